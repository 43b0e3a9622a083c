"""Test the predefined corpus queries on the sample tables against brute-force reference implementations."""

import struct
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from playloom.llm import production, queries
from tests.ahead import run_in_background
from tests.llm.test_byte_bpe import reference_token_ids
from tests.llm.test_line_dedup import reference_removed_lines
from tests.llm.test_mixing import reference_targets
from tests.llm.test_secret_scan import reference_pattern_matches
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substring_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def answered(request, spark, small_dir):
    with run_in_background(
        request,
        lambda query: getattr(queries, query)(spark.newSession(), small_dir).collect(),
    ) as get_rows:
        yield get_rows


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def result(answered, query, texts) -> list[tuple]:
    """Return each row of the query result paired with its document's text."""
    rows = answered(query=query)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return [(row, texts[row.doc_id]) for row in rows]


@pytest.mark.parametrize("query", ["source_mix"])
def test_source_mix_meets_targets(result):
    sizes, sampled_words = Counter(), Counter()
    for row, text in result:
        assert row.size == len(text.encode().split())
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(reference_targets(sizes), abs=0.5)


@pytest.mark.parametrize("query", ["deduplicated_lines"])
def test_removed_lines_match_reference(result, texts):
    expected = reference_removed_lines(list(texts.items()))
    assert all(
        row.removed_lines == expected[row.doc_id, text] for row, text in result
    ) and any(expected.values())


@pytest.mark.parametrize("query", ["simhash_groups"])
def test_fingerprints_match_reference(result):
    assert all(
        row.fingerprint == f"{reference_fingerprint(text):016x}" for row, text in result
    )
    assert len({(text, row.component_id) for row, text in result}) == len(
        {text for _, text in result}
    )


@pytest.mark.parametrize("query", ["token_round_trip"])
def test_token_id_and_text_digests_match_reference(result):
    ranks = production.load_default_vocabulary().ranks
    for row, text in result:
        ids = reference_token_ids(text, ranks)
        digests = [
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        assert row[1:] == (len(ids), *digests)


@pytest.mark.parametrize("query", ["secret_findings"])
def test_secret_findings_match_reference(result):
    for row, text in result:
        matches = reference_pattern_matches(text)
        counts = Counter(kind for kind, _, _ in matches)
        spans = [":".join(map(str, secret)) for secret in matches]
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"]) and set(
            spans
        ) <= set(row.spans.split(","))
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()


@pytest.mark.parametrize("query", ["deduplicated_substrings"])
def test_removed_bytes_match_reference(result, texts):
    expected = brute_force_dedup(list(texts.items()), 100)
    for row, text in result:
        spans, kept = expected[row.doc_id, text]
        assert row[1:] == (
            len(text.encode()),
            len(text.encode()) - len(kept),
            len(spans),
            sha256(kept).hexdigest(),
        )
