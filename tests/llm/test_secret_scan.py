"""Test secret scanning against a Python regex reference and on unseen tokens. All credentials here are fake."""

import random
import re
import string

import pytest

from playloom.llm.secret_samples import generate_labelled_tokens
from playloom.llm.secret_scan import (
    ASSIGNMENT_PATTERN,
    SECRET_KINDS,
    RandomnessModel,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_in_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)

NON_SECRET_TEXT = """
    internationalization getElementsByClassName DEFAULT_BUFFER_CAPACITY src/main/resources/templates
    well-known-state-of-the-art NullPointerException maximum_retry_attempts 2024-03-04-release-notes
    Donaudampfschifffahrtsgesellschaft ------------------------ xxxxxxxxxxxxxxxxxxxxxxxx org/en/7817/overview
""".split()


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    docs_df = documents(
        spark, [(0, None), *((i, generate_text(i, 80)) for i in range(200))]
    )
    return RandomnessModel.fit(generate_labelled_tokens(docs_df))


def reference_pattern_matches(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(), 0, match.end())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.A)
        if len(match[2]) >= 12
    ]
    for kind, pattern, min_len in [(1, "AKIA[A-Z0-9]+", 18), (2, "[0-9a-f]+", 16)]:
        spans += [
            (match.start(), kind, match.end())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_len
        ]
    return [(SECRET_KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def test_reports_common_patterns_with_code_point_offsets(spark, model):
    rng = random.Random(0)
    parts = ["token", "API_key", "PassWD", "ſecret", "=", ": ", '"', " ", "😀"]
    parts += ["AKIA", "X7Q2K9Z", "0a1b2c3d", "abc.def"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token= abcdefghijklm",
        "a" * 15,
        "a" * 16,
        "é " + "0123456789abcdef, " * 20_000,
    ]
    result_df = scan_secrets(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in texts]), "secrets"
        ),
        model,
    )
    actual = result_df.collect()
    assert_extra_columns_preserved(actual)
    assert_no_python_in_plan(result_df)
    assert len(actual) == len(texts) and {
        secret.kind for row in actual for secret in row.secrets
    } == set(SECRET_KINDS)
    for row in actual:
        assert [
            tuple(secret) for secret in row.secrets if secret.kind != "random"
        ] == reference_pattern_matches(row.text or "")


def test_randomness_model_distinguishes_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 44)))
        for alphabet in alphabets * 100
    ]
    texts = [
        *(f"use ({key})." for key in keys),
        " ".join(NON_SECRET_TEXT),
        generate_text(999, 3000).replace("a ", "a"),
    ]
    *key_rows, non_secret_row, long_words_row = scan_secrets(
        documents(spark, enumerate(texts)), model
    ).collect()
    detected = [
        list(map(tuple, row.secrets)) == [("random", 5, len(row.text) - 2)]
        for row in key_rows
    ]
    assert sum(detected) >= 0.95 * len(keys)
    assert [
        row.text[start:end]
        for row in (non_secret_row, long_words_row)
        for _, start, end in row.secrets
    ] == []


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        scan_secrets(
            docs_df,
            RandomnessModel.fit(generate_labelled_tokens(docs_df, max_documents=5)),
        ).collect()
        == []
    )
