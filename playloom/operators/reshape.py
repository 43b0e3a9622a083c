"""Reshaping results for reports and exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES_PER_ROW = 4096


def unpivot_metrics(metrics: DataFrame, label_col: str, result_type: str) -> DataFrame:
    """Unpivot each column into a row, with its name in `label_col` and its value in `result`."""
    cast_metrics = metrics.select(
        [F.col(name).cast(result_type) for name in metrics.columns]
    )
    return cast_metrics.unpivot([], metrics.columns, label_col, "result")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Large counts are split across tasks to avoid skew."""
    remaining_count = F.explode(
        F.sequence(F.col(count_col), F.lit(1), F.lit(-_COPIES_PER_ROW))
    )
    chunks = df.withColumn(count_col, remaining_count).repartition(*df.columns)
    return chunks.withColumn(
        count_col,
        F.explode(F.sequence(F.lit(1), F.least(count_col, F.lit(_COPIES_PER_ROW)))),
    ).drop(count_col)


def union_users_and_games(users: DataFrame, games: DataFrame) -> DataFrame:
    """Union user and game tables that have the same non-key columns, keyed by `side` and a string `entity`."""

    def with_entity_key(df: DataFrame, side: str, key: str) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"), F.col(key).cast("string").alias("entity"), "*"
        ).drop(key)

    return with_entity_key(users, "user", "user_id").unionByName(
        with_entity_key(games, "game", "game")
    )
