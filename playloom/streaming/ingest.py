"""Streaming ingestion, cleaning and validation."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import (
    USER_GAME_ACTION_KEY,
    has_keys,
    has_known_action,
    is_invalid_play,
    is_invalid_purchase,
    is_valid_row,
)
from playloom.operators.cleaning import clean_log
from playloom.operators.csv_lines import file_accounts, parse_lines
from playloom.plans.ingest import LoadedLog
from playloom.runtime.parallel import run_concurrently
from playloom.sources.store import Store
from playloom.streaming.dedup import deduplicate_feed
from playloom.streaming.live import (
    AVAILABLE_NOW,
    LiveTable,
    Trigger,
    maintain_table,
    start,
)


def start_csv_ingest(
    lines: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Append valid lines to `typed_log` and invalid ones to `line_quarantine`. The result holds per-file counts."""
    typed_table = store.appended("typed_log")
    quarantine_table = store.appended("line_quarantine")
    parsed_df = parse_lines(lines)
    audit_table = store.appended("file_accounts", file_accounts(parsed_df).schema)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df.persist()
        try:
            loaded = LoadedLog.of(batch_df, F.col("reason").isNull())
            appends = [
                (typed_table, loaded.rows),
                (quarantine_table, loaded.quarantine),
                (audit_table, file_accounts(batch_df)),
            ]
            run_concurrently(
                store.spark, (partial(table.add, batch_id, df) for table, df in appends)
            )
        finally:
            batch_df.unpersist()

    def read_file_counts() -> DataFrame:
        audit_df = audit_table.read()
        return audit_df.groupBy("file_name").sum().toDF(*audit_df.columns)

    return LiveTable(
        [start(parsed_df, store, "typed_log", write_batch, trigger)], read_file_counts
    )


def maintain_clean_log(
    feed: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Maintain `live_clean_log`, the feed's purchase counts and total hours, by upserting changed rows."""
    return maintain_table(
        clean_log(deduplicate_feed(feed.filter(is_valid_row()))),
        store,
        "live_clean_log",
        USER_GAME_ACTION_KEY,
        trigger,
    )


def monitor_quality(
    feed: DataFrame, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> LiveTable:
    """Maintain per-batch record, duplicate and fault counts in `batch_quality`, and quarantine invalid records."""
    fault_conditions = _build_fault_conditions()
    records_df = deduplicate_feed(feed).select(
        "batch_no", F.lit(True).alias("is_record"), *fault_conditions.values()
    )
    counts_df = (
        records_df.toDF("batch_no", "is_record", *fault_conditions)
        .unionByName(
            feed.select("batch_no", F.lit(False).alias("is_record")),
            allowMissingColumns=True,
        )
        .groupBy("batch_no")
        .agg(
            F.count_if("is_record").alias("records"),
            (F.count_if(~F.col("is_record")) - F.count_if("is_record")).alias(
                "resent_rows"
            ),
            *(
                F.count_if(fault).alias(f"{fault}_records")
                for fault in fault_conditions
            ),
        )
    )
    detected_faults = F.array_compact(
        F.array(
            *(F.when(condition, fault) for fault, condition in fault_conditions.items())
        )
    )
    invalid_df = deduplicate_feed(
        feed.filter(F.greatest(*fault_conditions.values()))
    ).withColumn("faults", detected_faults)

    quality_table = maintain_table(
        counts_df, store, "batch_quality", ["batch_no"], trigger
    )
    quarantine_table = maintain_table(
        invalid_df, store, "record_quarantine", None, trigger
    )
    return LiveTable(
        [*quality_table.queries, *quarantine_table.queries], quality_table.read
    )


def _build_fault_conditions() -> dict[str, Column]:
    return {
        "null_key": ~has_keys(),
        "bad_action": ~has_known_action(),
        "bad_purchase": is_invalid_purchase(),
        "bad_play": is_invalid_play(),
    }
