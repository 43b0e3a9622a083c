"""Input table readers. Each table is stored in the data folder as a file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playloom.operators.factors import FactorModels

SCHEMAS = {
    "interactions": "user_id bigint, game string, action string, value double",
    "log_lines": "line_id bigint, file_name string, line string",
    "interaction_feed": (
        "record_id bigint, batch_no int, logged_at timestamp, user_id bigint, game string, action string, value double"
    ),
    "model_runs": "run_id string, experiment string, factor_rank int, reg_param double, rmse double",
    "user_factors": "run_id string, user_id bigint, features array<float>",
    "game_factors": "run_id string, game string, features array<float>",
}

_MICRO_BATCH_BYTES_PER_CORE = 64 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_feed")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def read_models(spark: SparkSession, data_dir: str) -> FactorModels:
    return FactorModels.of(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "game_factors"),
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a reader that limits each micro-batch to `files_per_trigger` files, or by default one wave of tasks."""
    if files_per_trigger is not None:
        return spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    cores = spark.sparkContext.defaultParallelism
    return spark.readStream.option(
        "maxBytesPerTrigger", cores * _MICRO_BATCH_BYTES_PER_CORE
    )


def stream_feed(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the feed as a stream of existing and newly arriving files."""
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches one.
    reader = create_file_stream_reader(spark, files_per_trigger).schema(
        SCHEMAS["interaction_feed"]
    )
    return reader.parquet(f"{data_dir}/{{interaction_feed.parquet}}")


def require_schema(df: DataFrame, table_name: str) -> None:
    """Raise ValueError unless `df` has exactly the columns and types of the named table."""
    expected = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(SCHEMAS[table_name])
    ]
    if sorted(df.dtypes) != sorted(expected):
        raise ValueError(f"expected the columns {expected}, but found {df.dtypes}")
