"""Profile a folder of CSV files before ingestion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.functions.log import LOG_COLUMNS
from playloom.operators import csv_lines
from playloom.sources.csv_files import read_numbered_lines
from playloom.sources.store import Store


def inspect_csv_folder(
    spark: SparkSession, input_folder: str, report_folder: str
) -> DataFrame:
    """Publish each file's `first_lines`, `column_types` and numbered `bad_lines`, and return `file_summary`.

    The summary has one row per file, omitting empty files. Input files are read once and never modified.
    """
    store = Store(spark, report_folder)
    lines = read_numbered_lines(spark, input_folder)
    tables = {
        "first_lines": csv_lines.first_lines(
            lines.withColumnRenamed("line_no", "line_id")
        ),
        "column_types": csv_lines.infer_column_types(lines),
        "bad_lines": csv_lines.get_malformed_lines(lines),
    }
    return store.publish(
        "file_summary", partial(_build_file_summary, lines, **store.publish_all(tables))
    )


def _build_file_summary(
    lines: DataFrame,
    first_lines: DataFrame,
    column_types: DataFrame,
    bad_lines: DataFrame,
) -> DataFrame:
    counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    previews = first_lines.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"].alias(
            "first_lines"
        ),
        F.bool_or("has_header").alias("has_header"),
    )
    type_exprs = (
        F.max(F.when(F.col("column_name") == name, F.col("inferred_type")))
        for name in LOG_COLUMNS
    )
    types = column_types.groupBy("file_name").agg(
        F.array(*type_exprs).alias("column_types")
    )
    errors = bad_lines.groupBy("file_name").agg(
        F.count("*").alias("bad_lines"),
        F.min("line_no").alias("first_bad_line_no"),
        F.max("line_no").alias("last_bad_line_no"),
    )
    summary = (
        counts.join(previews, "file_name")
        .join(types, "file_name", "left")
        .join(errors, "file_name", "left")
    )
    default_types = F.lit(["string"] * len(LOG_COLUMNS))
    return summary.withColumn(
        "column_types", F.coalesce("column_types", default_types)
    ).fillna({"bad_lines": 0})
