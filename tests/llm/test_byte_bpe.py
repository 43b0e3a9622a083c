"""Test byte-level BPE against a reference implementation and check encode/decode round trips."""

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from playloom.llm import byte_bpe, production
from tests.frames import make_df, get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    None,
    "",
    " ",
    "It's 2 o'clock,  we'll\tgo \n\n now",
    "<|endoftext|>",
    "=" * 90,
]
TEXTS += ["naïve 😀 文字、かな。\x1c \x85"]


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return production.load_default_vocabulary()


def reference_token_ids(text: str, ranks: dict[bytes, int]) -> list[int]:
    token_ids = []
    for match in regex.findall(byte_bpe.SPLIT_PATTERN, text):
        tokens = (
            [match.encode()]
            if match.encode() in ranks
            else [bytes([byte]) for byte in match.encode()]
        )
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
            if a + b in ranks
        ]:
            _, i = min(merges)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        token_ids += [ranks[token] for token in tokens]
    return token_ids


def test_token_ids_match_reference_with_small_chunks(spark, vocabulary):
    rows = [
        *enumerate([*TEXTS, generate_text(0, 300)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "token_ids", "n_tokens", "decoded"
    )
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(docs_df, vocabulary, piece_chars=4), vocabulary
    )
    actual = decoded_df.collect()
    assert len(actual) == len(rows) and "Exchange" not in get_physical_plan(decoded_df)
    assert_extra_columns_preserved(actual)
    for row in actual:
        assert row.token_ids == reference_token_ids(
            row.text or "", vocabulary.ranks
        ) and row.n_tokens == len(row.token_ids)
        assert row.decoded == (row.text or "").encode()


def test_round_trip_preserves_very_long_texts(spark, vocabulary):
    docs_df = documents(
        spark,
        enumerate([generate_text(1, 100_000), " " * 1_100_000 + "x", "a" * 200_000]),
    )
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs_df, vocabulary), vocabulary)
    assert decoded_df.filter("decoded = binary(text) AND n_tokens > 0").count() == 3


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary):
    token_id_lists = [[vocabulary.ranks[b"\xc3"]], [], None, [None], [10**6], [-1]]
    actual = byte_bpe.decode(
        make_df(spark, zip(token_id_lists), "token_ids array<int>").coalesce(1),
        vocabulary,
    ).collect()
    assert [row.decoded for row in actual] == [b"\xc3", b"", None, None, None, None]


def test_handles_empty_input(spark, vocabulary):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


@given(st.text("as'l1.! \t\n\x1c\x85　é文。", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, piece_chars):
    chunks = byte_bpe.split_at_safe_boundaries(text, piece_chars)
    pretokenise = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    assert [match for chunk in chunks for match in pretokenise(chunk)] == pretokenise(
        text
    )
