"""Ingestion ledger that tracks which feed records a job has ingested."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.sources.store import Store


def append_new_records(feed: DataFrame, store: Store, name: str) -> DataFrame:
    """Append new records, deduplicated by record_id, and return the full ledger.

    The new records of each batch form a `step`, numbered from 1 in ascending batch_no order. Late-arriving records
    for an already ingested batch get a later step instead of being lost; `as_of_batch` is the highest batch so far.
    The ledger stores a checksum per batch, so unchanged batches are skipped without a join.
    """
    template_df = feed.withColumns({"step": F.lit(0), "as_of_batch": F.lit(0)})
    ledger = store.appended(name, template_df.schema)
    last_step = ledger.last_batch() or 0
    stored_checksums = (
        dict(json.loads(ledger.source_of(last_step))) if last_step else {}
    )

    checksum = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64("record_id").cast("decimal(38, 0)"))
    )
    changed_checksums = dict(
        sorted(
            set(map(tuple, feed.groupBy("batch_no").agg(checksum).collect()))
            - stored_checksums.items()
        )
    )
    if changed_checksums:
        new_records_df = feed.filter(
            F.col("batch_no").isin(list(changed_checksums))
        ).dropDuplicates(["record_id"])
        if updated_batches := list(changed_checksums.keys() & stored_checksums.keys()):
            new_records_df = new_records_df.join(
                ledger.read().filter(F.col("batch_no").isin(updated_batches)),
                "record_id",
                "left_anti",
            )
        entries_df = new_records_df.withColumns(
            _build_step_columns(
                list(changed_checksums), last_step, max(stored_checksums, default=0)
            )
        )
        ledger.add(
            last_step + len(changed_checksums),
            entries_df,
            source=json.dumps(sorted((stored_checksums | changed_checksums).items())),
        )
    return ledger.read()


def _build_step_columns(
    batches: list[int], last_step: int, highest_batch: int
) -> dict[str, Column]:
    step = last_step + F.array_position(F.lit(batches), F.col("batch_no"))
    return {
        "step": step.cast("int"),
        "as_of_batch": F.greatest("batch_no", F.lit(highest_batch)),
    }
