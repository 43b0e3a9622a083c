"""Test the corpus pipeline on synthetic documents with injected data quality issues."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from playloom.runtime.scratch import materialise
from tests.frames import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_labels(folder, labels: dict[int, int]) -> None:
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), folder / "labels.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {
        i: "\n".join(generate_text(10 * i + line_no, 12) for line_no in range(4))
        for i in range(60)
    }
    noisy = {
        i: generate_text(i, 40).upper().replace(" ", "!! ") for i in range(100, 130)
    }
    footer = "\n".join(generate_text(5000 + line_no, 8) for line_no in range(30))
    edge_cases = {
        200: clean[0],
        201: f"{generate_text(900, 50)}\n{footer}",
        202: f"{generate_text(901, 50)}\n{footer}",
    }
    edge_cases |= {
        203: generate_text(902, 3000),
        204: generate_text(902, 3000) + " again",
        205: None,
        206: "",
        None: generate_text(903, 40),
    }
    texts = clean | noisy | edge_cases
    rows = [
        (i, text, None, ["a", "b", None][(i or 0) % 3], text and len(text) or 0)
        for i, text in texts.items()
    ]
    write_labels(
        tmp_path, dict.fromkeys(range(40), 1) | dict.fromkeys(range(100, 120), 0)
    )

    docs_df = input_df = with_conflicting_columns(
        make_df(spark, [*rows, rows[5]], SCHEMA), "score", "shard", "removed_lines"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    filtered, trimmed, deduplicated, mixed, tokenised = stage_outputs

    assert (
        texts.keys() - noisy.keys() - {205, 206}
        <= {row.doc_id for row in filtered}
        <= texts.keys() - noisy.keys()
    )
    assert {row.doc_id for row in filtered} - {row.doc_id for row in trimmed} == {200}
    assert {row.doc_id for row in trimmed if row.text != texts[row.doc_id]} == {202}
    assert all(row.n_chars == len(row.text or "") for row in trimmed)
    assert sorted(row.doc_id or 0 for row in deduplicated if row.text) == [
        0,
        *clean,
        201,
        202,
        203,
    ]
    word_counts = {
        source: sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in ("a", "b")
    }
    assert word_counts["a"] > 2 * word_counts["b"] and {row.score for row in mixed} == {
        "extra"
    }
    assert_extra_columns_preserved(mixed)
    assert len(tokenised) == len(mixed) and all(
        row.round_trip and row.n_tokens > 0 for row in tokenised
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, {})
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    result_df = spark.read.parquet(str(tmp_path / "tokens"))
    assert "token_ids" in result_df.columns and result_df.isEmpty()
