"""Ingestion jobs that load CSV exports into a typed log and clean the raw log."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.functions.log import LOG_COLUMNS, USER_GAME_ACTION_KEY, invalid_reason
from playloom.operators.cleaning import clean_log, plays, purchases
from playloom.operators.csv_lines import parse_lines
from playloom.operators.quality import require_unique
from playloom.sources.csv_files import read_lines
from playloom.sources.store import Store

CLEAN_LOG_VIEW = "clean_log"


class LoadedLog(NamedTuple):
    """Typed `rows` from valid lines, and a `quarantine` with the file_name, line and reason for each rejected line."""

    rows: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(cls, parsed: DataFrame, is_valid: Column) -> "LoadedLog":
        return cls(
            parsed.filter(is_valid).select(*LOG_COLUMNS),
            parsed.filter(~is_valid).select("file_name", "line", "reason"),
        )


def load_csv(input_folder: str, store: Store, usable_only: bool = False) -> LoadedLog:
    """Load a folder of CSV exports. With `usable_only`, also quarantine rows with a null key or unknown action.

    Typed and quarantined rows are written as the two partitions of `loaded_log`, so the files are parsed only once.
    Both partitions are replaced together and therefore always account for every input line.
    """
    parsed = parse_lines(read_lines(store.spark, input_folder))
    if usable_only:
        parsed = parsed.withColumn("reason", F.coalesce("reason", invalid_reason()))
    is_rejected = F.col("reason").isNotNull()
    classified = parsed.withColumns(
        {
            "line": F.when(is_rejected, F.col("line")),
            "outcome": F.when(is_rejected, "quarantined").otherwise("typed"),
        }
    )
    return LoadedLog.of(
        store.publish("loaded_log", classified, ["outcome"]),
        F.col("outcome") == "typed",
    )


def publish_clean_log(log: DataFrame, store: Store) -> DataFrame:
    """Publish `clean_log`, partitioned by action so that plays and purchases can be read separately."""
    return store.publish("clean_log", partial(clean_log, log), ["action"])


def register_clean_log(
    clean_df: DataFrame, view_name: str = CLEAN_LOG_VIEW
) -> DataFrame:
    """Validate key uniqueness and register temp views `<view_name>`, `<view_name>_plays` and `<view_name>_purchases`."""
    require_unique(clean_df, USER_GAME_ACTION_KEY)
    clean_df.createOrReplaceTempView(view_name)
    plays(clean_df).createOrReplaceTempView(f"{view_name}_plays")
    purchases(clean_df).createOrReplaceTempView(f"{view_name}_purchases")
    return clean_df.sparkSession.table(view_name)


def clean_csv_exports(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load a folder of CSV exports and publish the clean log, quarantining all rejected rows."""
    store = Store(spark, output_folder)
    return publish_clean_log(
        load_csv(input_folder, store, usable_only=True).rows, store
    )
