"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Every stage takes (spark, docs, sf_dir), where sf_dir is the data directory, and processes the full output of the
previous stage. All stages except the last preserve the document schema. Nulls, duplicate rows and empty tables are
handled as documented by the operators in `playloom.llm`.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.llm import byte_bpe, production
from playloom.llm.line_dedup import remove_repeated_chunks
from playloom.llm.resources import run_and_checkpoint
from playloom.llm.rows import unpack_rows
from playloom.llm.simhash import drop_near_duplicates
from playloom.llm.tables import read_documents, read_labels
from playloom.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document is labelled, all are kept."""
    scored = production.fit_and_score_quality(
        _pack_documents(docs), read_labels(spark, sf_dir)
    )
    return _unpack_documents(scored.filter(F.col("predicted") == 1))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated chunks of lines and drop documents that become empty as a result."""
    cleaned = remove_repeated_chunks(_pack_documents(docs))
    return _unpack_documents(
        cleaned.filter((F.size("removed_lines") == 0) | (F.col("text") != "")),
        recount=True,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near duplicates."""
    return drop_near_duplicates(docs, **production.SIMHASH_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match each source's target weight, then shuffle them."""
    return _unpack_documents(
        production.plan_default_mixture(
            _pack_documents(docs), whole_documents=True
        ).rows()
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids. `round_trip` flags whether they decode to the exact original text."""
    vocabulary = production.load_default_vocabulary()
    decoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_and_checkpoint(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training mix."
    )
    parser.add_argument(
        "input", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder that receives the token ids as Parquet"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    run(build_session(args.master), args.input).write.parquet(args.output)


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and nest the rest in the `row` struct so results cannot overwrite them."""
    return docs.select(
        "doc_id",
        "source",
        "text",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def _unpack_documents(packed: DataFrame, recount: bool = False) -> DataFrame:
    updates = {"text": F.col("text")}
    if recount:
        updates["n_chars"] = F.coalesce(F.length("text").cast("long"), "row.n_chars")
    return unpack_rows(packed, updates)


if __name__ == "__main__":
    main()
