"""Readers for the corpus tables. Each is stored in the data directory as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from playloom.sources.tables import read_with_inferred_schema


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source, n_chars."""
    return read_with_inferred_schema(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: doc_id, quality and toxic (0 or 1). Only some documents are labelled."""
    return read_with_inferred_schema(spark, data_dir, "labels")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: vec_id, embedding, label."""
    return read_with_inferred_schema(spark, data_dir, "embeddings")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: page_id, url, html."""
    return read_with_inferred_schema(spark, data_dir, "pages")
