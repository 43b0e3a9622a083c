"""Queries that apply each operator to its full table with production settings. Each takes (spark, data_dir)."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.llm import byte_bpe, production
from playloom.llm.embedding_dedup import find_near_duplicate_vectors
from playloom.llm.expressions import to_utf8
from playloom.llm.line_dedup import remove_repeated_chunks
from playloom.llm.secret_samples import generate_labelled_tokens
from playloom.llm.secret_scan import SECRET_KINDS, RandomnessModel, scan_secrets
from playloom.llm.simhash import find_near_duplicate_groups
from playloom.llm.substring_dedup import remove_repeated_substrings
from playloom.llm.tables import read_documents, read_embeddings, read_labels


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the mixture samples from each document to meet its source's target."""
    return production.plan_default_mixture(read_documents(spark, data_dir)).report()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that appear in an earlier document, and report which lines were removed."""
    cleaned = remove_repeated_chunks(read_documents(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its group, and whether to keep it."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir), threshold=0.9)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), **production.SIMHASH_PARAMS
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    vocabulary = production.load_default_vocabulary()
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    )
    digests = [
        _ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return decoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    scored = production.fit_and_score_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id", production.is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of pattern matches, and all spans as kind:start:end."""
    docs = read_documents(spark, data_dir)
    scanned = scan_secrets(docs, RandomnessModel.fit(generate_labelled_tokens(docs)))

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    *pattern_counts, n_random = map(count_secrets, SECRET_KINDS)
    pattern_spans = _format_secrets(
        F.filter("secrets", lambda secret: secret["kind"] != "random")
    )
    digests = [
        F.sha2(pattern_spans, 256).alias("base_sha256"),
        _format_secrets(F.col("secrets")).alias("spans"),
    ]
    return scanned.select("doc_id", *pattern_counts, *digests, n_random)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, and report removal counts and a digest of each remaining text."""
    cleaned = remove_repeated_substrings(read_documents(spark, data_dir), min_bytes=100)
    n_bytes = F.length(to_utf8("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _format_secrets(secrets: Column) -> Column:
    return F.array_join(
        F.transform(
            secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        ),
        ",",
    )


def _ids_sha256(ids_column: str) -> Column:
    """Return the SHA-256 digest of the ids in their training storage format: little-endian uint32."""

    @F.arrow_udf("string")
    def digest(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in batch
            ],
            pa.string(),
        )

    return digest(ids_column)
