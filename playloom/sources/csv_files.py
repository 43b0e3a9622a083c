"""Readers and writers for folders of headerless CSV exports.

An export is either a single file or a `file_name=<name>.parts` subfolder of part files. The fixed suffix prevents
Spark from mistaking a name for an in-progress copy or a null partition value.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playloom.functions.log import LOG_COLUMNS
from playloom.operators.joins import join_lookup
from playloom.runtime import files
from playloom.runtime.scratch import materialise
from playloom.runtime.settings import use_default_settings, get_file_listing_settings
from playloom.sources.tables import SCHEMAS, create_file_stream_reader

_PARTS_FOLDER_SUFFIX = ".parts"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write (line_id, file_name, line) rows as exports in a new folder. Large exports are split across tasks."""
    sort_columns = ["file_name", "line_id"]
    suffixed_df = lines_df.select(
        F.concat("file_name", F.lit(_PARTS_FOLDER_SUFFIX)).alias("file_name"),
        "line_id",
        "line",
    )
    sorted_df = suffixed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    if not lines_df.filter(F.col("line").startswith(_BYTE_ORDER_MARK)).isEmpty():
        sorted_df = sorted_df.mapInArrow(
            _escape_byte_order_marks, suffixed_df.schema
        ).sortWithinPartitions(*sort_columns)
    sorted_df.drop("line_id").write.partitionBy("file_name").text(folder)


def peek(spark: SparkSession, path: str, num_lines: int = 5) -> DataFrame:
    """Return the first raw lines of a file, to check for a header without reading the whole file."""
    return spark.read.text(path).limit(num_lines).toDF("line")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports in a folder as rows of `file_name` and `line`."""
    return _load_lines(spark, spark.read, folder)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines like `read_lines`, adding a 1-based `line_no` within each export.

    Lines are numbered within each input split, then offset by the line counts of the preceding splits.
    """
    path_col = F.col("_metadata.file_path")
    split_key = F.struct(
        F.length(path_col).alias("digits"), path_col, "_metadata.file_block_start"
    ).alias("split")
    lines_df = materialise(
        _load_lines(
            spark,
            spark.read,
            folder,
            split_key,
            F.monotonically_increasing_id().alias("tick"),
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("tick").alias("last_tick")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("last_tick")
    with_offsets_df = join_lookup(
        lines_df,
        materialise(splits_df.select("split", offset.alias("shift"))),
        "split",
        skewed=False,
    )
    return with_offsets_df.select(
        "file_name", (F.col("tick") + F.col("shift")).alias("line_no"), "line"
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream lines from existing and newly arriving files, with the same columns as `read_lines`."""
    return _load_lines(
        spark, create_file_stream_reader(spark, files_per_trigger), folder
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the path, length and modification time of each file without reading its contents."""
    with use_default_settings(spark, get_file_listing_settings(spark)):
        return (
            spark.read.format("binaryFile")
            .load(folder)
            .select("path", "length", "modificationTime")
        )


def read_trusted_csv(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Read a log from well-formed exports with Spark's built-in CSV reader. A malformed line fails the job."""
    reader = spark.read.options(
        header=False, escape='"', mode="FAILFAST", inferSchema=infer_schema
    )
    df = reader.csv(path, schema=None if infer_schema else SCHEMAS["interactions"])
    return df.drop("file_name").toDF(*LOG_COLUMNS)


def _load_lines(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    *extra_columns: Column,
) -> DataFrame:
    if files.exists(spark, f"{folder}/file_name=*"):
        reader = reader.schema("value string, file_name string")
        name_col = F.col("file_name")
        name_col = F.when(
            name_col.endswith(_PARTS_FOLDER_SUFFIX),
            F.left(name_col, F.length(name_col) - len(_PARTS_FOLDER_SUFFIX)),
        ).otherwise(name_col)
    else:
        # Spark reports the file name URI-encoded. Escape plus signs so they are not decoded as spaces.
        name_col = F.url_decode(
            F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        )
    with use_default_settings(spark, get_file_listing_settings(spark)):
        return reader.text(folder).select(
            name_col.alias("file_name"), F.col("value").alias("line"), *extra_columns
        )


def _escape_byte_order_marks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Double any byte order mark at the start of a part file, because readers strip the first one."""
    previous_name = pa.array([""])
    for batch in batches:
        file_names = batch["file_name"]
        lines = batch["line"]
        is_first_line = pc.not_equal(
            file_names,
            pa.concat_arrays([previous_name.cast(file_names.type), file_names[:-1]]),
        )
        double_bom_lines = pc.replace_substring(
            lines, _BYTE_ORDER_MARK, 2 * _BYTE_ORDER_MARK, max_replacements=1
        )
        escaped_lines = pc.if_else(
            pc.and_(is_first_line, pc.starts_with(lines, _BYTE_ORDER_MARK)),
            double_bom_lines,
            lines,
        )
        yield batch.set_column(
            batch.schema.get_field_index("line"), "line", escaped_lines
        )
        previous_name = file_names[-1:]
