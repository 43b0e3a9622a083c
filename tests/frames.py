"""Helpers for building small test DataFrames and inspecting their query plans."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playloom.operators.factors import Vectors
from playloom.operators.ratings import with_rating
from playloom.sources.tables import SCHEMAS


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_log(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, SCHEMAS["interactions"])


def make_pairs(
    spark: SparkSession, rows: Iterable[tuple[int, str, float]]
) -> DataFrame:
    return with_rating(
        make_df(spark, rows, "user_id bigint, game string, hours double")
    )


def make_vectors(spark: SparkSession, rows: Iterable[tuple], key: str) -> Vectors:
    return Vectors.of(
        make_df(
            spark, rows, SCHEMAS["game_factors" if key == "game" else "user_factors"]
        ),
        key,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_records(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total
