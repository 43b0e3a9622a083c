"""Expose a job's stored tables as SQL views in any later session."""

import re

from pyspark.sql import SparkSession

from playloom.sources.store import Store


def register_views(spark: SparkSession, output_folder: str) -> list[str]:
    """Register the current snapshot of every table in an output folder as a temporary view and return the view names.

    A table in a subfolder, such as `full/errors`, becomes `full_errors`. Superseded and uncommitted versions are
    excluded. Each view is pinned to the snapshot it was registered with; call this again to refresh it.
    """
    store = Store(spark, output_folder)
    table_names = store.table_names()
    view_to_table = {
        re.sub(r"\W", "_", table, flags=re.ASCII).lower(): table
        for table in table_names
    }
    if len(view_to_table) < len(table_names):
        raise ValueError(
            f"some of these tables would get the same view name: {table_names}"
        )
    for view, table in view_to_table.items():
        store.current(table).createOrReplaceTempView(f"`{view}`")
    return list(view_to_table)
