"""Profile and parse raw CSV export lines, given as rows with `file_name` and `line` columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playloom.functions.csv_fields import (
    unquote_field,
    is_valid_line,
    is_number,
    split_fields,
    malformed_reason,
)
from playloom.functions.log import LOG_COLUMNS, is_play, is_purchase
from playloom.functions.stats import total
from playloom.operators.joins import join_lookup
from playloom.operators.ordering import with_row_number, get_top_k_per_group
from playloom.runtime.scratch import materialise

# Java's (?i) ignores the case of ASCII letters only.
_HEADER_PATTERN = rf"(?i)\A{','.join(LOG_COLUMNS)}\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into the four typed log columns and add a rejection `reason` to malformed lines."""
    fields_df = lines.withColumn("_fields", split_fields(F.col("line"))).withColumns(
        {
            name: unquote_field(F.get("_fields", position))
            for position, name in enumerate(LOG_COLUMNS)
        }
    )
    checked_df = fields_df.withColumn(
        "reason", malformed_reason(*map(F.col, ["line", "_fields", "user_id", "value"]))
    )
    typed_cols = {
        "user_id": F.col("user_id").try_cast("bigint"),
        "game": F.col("game"),
        "action": F.col("action"),
        "value": F.col("value").try_cast("double"),
    }
    is_valid = F.col("reason").isNull()
    return checked_df.withColumns(
        {name: F.when(is_valid, col) for name, col in typed_cols.items()}
    ).drop("_fields")


def first_lines(lines: DataFrame, num_lines: int = 5) -> DataFrame:
    """Return the first `num_lines` lines of each file, ordered by `line_id`, with a `has_header` flag."""
    head_df = get_top_k_per_group(lines, ["file_name"], ["line_id"], num_lines)
    is_header = (F.col("place") == 1) & F.col("line").rlike(_HEADER_PATTERN)
    return head_df.select(
        "file_name",
        F.col("place").alias("line_no"),
        "line",
        F.bool_or(is_header).over(Window.partitionBy("file_name")).alias("has_header"),
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their rejection `reason`. Valid lines are filtered out before parsing."""
    return parse_lines(lines.filter(~is_valid_line(F.col("line")))).select(
        *lines.columns, "reason"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their `reason` and 1-based `line_no` within the file, numbered by `line_id`."""
    malformed_df = materialise(get_malformed_lines(lines.select("line_id", "line")))
    numbered_df = with_row_number(
        lines.select("file_name", "line_id"), ["file_name", "line_id"], "position"
    )
    file_offsets = numbered_df.groupBy("file_name").agg(
        F.min("position").alias("start")
    )
    return join_lookup(
        numbered_df.join(malformed_df, "line_id"), file_offsets, "file_name"
    ).select(
        "line_id",
        "file_name",
        (F.col("position") - F.col("start") + 1).alias("line_no"),
        "line",
        "reason",
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest data type for each column of each file and count its non-numeric fields."""
    split_df = lines.select("file_name", split_fields(F.col("line")).alias("fields"))
    complete_fields = F.when(F.size("fields") == len(LOG_COLUMNS), F.col("fields"))
    fields_df = (
        split_df.select(
            "file_name", F.posexplode_outer(complete_fields).alias("position", "field")
        )
        .filter(F.col("position").isNotNull())
        .withColumn("text", unquote_field(F.col("field")))
        .withColumn("numeric", is_number(F.col("text")))
        .withColumn(
            "whole",
            F.when(
                F.col("numeric") & ~F.col("text").contains("."),
                F.col("text").try_cast("bigint"),
            ),
        )
    )
    non_null = F.count("text")
    non_numeric = F.count_if(~F.col("numeric"))
    data_type = (
        F.when((non_null == 0) | (non_numeric > 0), "string")
        .when(F.count("whole") < non_null, "double")
        .when((F.min("whole") >= -(2**31)) & (F.max("whole") < 2**31), "int")
        .otherwise("bigint")
    )
    return (
        fields_df.groupBy("file_name", "position")
        .agg(
            data_type.alias("inferred_type"),
            non_null.alias("filled_fields"),
            non_numeric.alias("non_numeric_fields"),
        )
        .withColumn("position", F.get(F.lit(list(LOG_COLUMNS)), "position"))
        .withColumnRenamed("position", "column_name")
    )


def file_accounts(parsed_df: DataFrame) -> DataFrame:
    """Return reconciliation totals per file: valid and rejected lines, purchase and play rows, and play hours."""
    return parsed_df.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("good_lines"),
        F.count("reason").alias("bad_lines"),
        F.count_if(is_purchase()).alias("purchase_rows"),
        F.count_if(is_play()).alias("play_rows"),
        total(F.when(is_play(), F.col("value"))).alias("play_hours"),
    )
