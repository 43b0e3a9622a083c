"""Parquet output tables with atomic commits, safe against job failures and retries.

Each write creates a new table subfolder, called a part, which becomes visible once its commit marker exists. Nothing
is overwritten or deleted, so readers keep a consistent snapshot while a table is replaced, on any file system.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playloom.operators.ordering import get_top_k_per_group
from playloom.runtime import files
from playloom.runtime.parallel import run_concurrently
from playloom.runtime.scratch import create_scratch_folder, scratch_scope
from playloom.sources.buckets import Buckets

Rows = DataFrame | Callable[[], DataFrame]

_COMMIT_MARKER = "_COMMITTED"
_COMPACTED_SUFFIX = "-compacted"
_MAX_TABLE_DEPTH = 4


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows, including duplicates."""
    count, digest = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{count}:{digest}"


class AppendTable:
    """An append-only table with one part per batch. If `schema` is given, it can be read before the first write."""

    kind = "appended"

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.spark, self.folder = spark, folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def parts(self) -> dict[str, str]:
        """Return the folders of all committed parts, keyed and sorted by part name."""
        return dict(
            sorted(
                (_parse_part_name(folder), folder) for folder in self._committed("*")
            )
        )

    def has(self, batch: int | str) -> bool:
        return bool(self._committed(batch))

    def last_batch(self) -> int | None:
        """Return the highest committed batch number, or None if there is none."""
        return next(
            (int(_parse_batch_range(folder)[1]) for folder in self._newest_first()),
            None,
        )

    def add(
        self,
        batch: int | str,
        data: Rows,
        partition_by: Sequence[str] = (),
        source: str | None = None,
    ) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self.has(batch):
            self._prepare(batch, data, partition_by, source)()
        self._tidy(batch)
        return self.read_batch(batch)

    def add_all(self, batches: Mapping[int, DataFrame]) -> None:
        """Write the uncommitted batches concurrently, then commit them in ascending order."""
        pending_batches = [batch for batch in sorted(batches) if not self.has(batch)]
        for commit in run_concurrently(
            self.spark,
            (
                partial(self._prepare, batch, batches[batch])
                for batch in pending_batches
            ),
        ):
            commit()
        if batches:
            self._tidy(max(batches))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(list(self._live_parts().values()))

    def read_batch(self, batch: int | str) -> DataFrame:
        return self._read(self._committed(batch)[-1:])

    def source_of(self, batch: int | str) -> str | None:
        """Return the `source` recorded when the batch was added."""
        return self.marker(self._committed(batch)[-1])["source"]

    def marker(self, folder: str) -> dict:
        """Read the part and table metadata from a part's commit marker."""
        return json.loads(files.read_text(self.spark, f"{folder}/{_COMMIT_MARKER}"))

    def _prepare(
        self,
        batch: int | str,
        data: Rows,
        partition_by: Sequence[str] = (),
        source: str | None = None,
    ) -> Callable[[], None]:
        """Write a part and return a callback that commits it."""
        folder = f"{self.folder}/{_format_part_name(batch)}.{uuid.uuid4().hex[:12]}"
        with scratch_scope():
            data = data() if callable(data) else data
            layout = self._write(batch, data, folder, partition_by)
        marker = json.dumps(
            {
                "kind": self.kind,
                "schema": data.schema.jsonValue(),
                "source": source,
                **layout,
            }
        )
        return lambda: files.write_text(
            self.spark, f"{folder}/{_COMMIT_MARKER}", marker
        )

    def _write(
        self, batch: int | str, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> dict:
        """Write the data files and return the layout metadata needed to read them."""
        df.write.partitionBy(*partition_by).parquet(folder)
        return {}

    def _tidy(self, batch: int | str) -> None:
        """Maintenance hook called after a batch is committed."""

    def _committed(self, batch: int | str) -> list[str]:
        markers = files.glob(
            self.spark, f"{self.folder}/{_format_part_name(batch)}.*/{_COMMIT_MARKER}"
        )
        return [marker.rpartition("/")[0] for marker in markers]

    def _live_parts(self, as_of: int | None = None) -> dict[str, str]:
        """Return the parts up to batch `as_of` not superseded by compaction, keyed by their first batch name."""
        return {
            _parse_batch_range(folder)[0]: folder
            for folder in reversed(list(self._newest_first(as_of)))
        }

    def _newest_first(self, as_of: int | None = None) -> Iterator[str]:
        """Yield live part folders, newest first, listing the table once and never accessing superseded parts."""
        all_parts = sorted(
            (_parse_part_name(folder), folder)
            for folder in files.glob(self.spark, f"{self.folder}/*.*")
        )
        min_covered_batch = None
        for _, folder in reversed(all_parts):
            first, last = _parse_batch_range(folder)
            is_candidate = (as_of is None or last <= _format_part_name(as_of)) and (
                min_covered_batch is None or first < min_covered_batch
            )
            if is_candidate and files.exists(self.spark, f"{folder}/{_COMMIT_MARKER}"):
                min_covered_batch = first
                yield folder

    def _read(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self._schema
        if schema is None:
            if not folders:
                raise FileNotFoundError(f"nothing has been written to {self.folder}")
            schema = StructType.fromJson(self.marker(folders[0])["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .selectExpr(*(f"`{name}`" for name in schema.names))
        )


class VersionedTable(AppendTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    kind = "replaced"


class BucketedVersionedTable(VersionedTable):
    """A versioned table with optional bucketing. `get_buckets` is called only when a version is written."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        get_buckets: Callable[[], Buckets | None],
    ):
        super().__init__(spark, folder)
        self._layout = get_buckets

    def read_batch(self, batch: int | str) -> DataFrame:
        folder = self._committed(batch)[-1]
        df = self._read([folder])
        buckets = self.marker(folder).get("buckets")
        return Buckets(*buckets).read(self.spark, folder, df.schema) if buckets else df

    def _write(
        self, batch: int | str, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> dict:
        buckets = self._layout()
        if buckets is None:
            return super()._write(batch, df, folder, partition_by)
        buckets.write(df, folder, in_order=True)
        return {"buckets": buckets}


class CompactedTable(AppendTable):
    """A table of numbered batches that compacts its newest parts once it has more than `compact_after` live parts.

    Compaction is size-tiered: an older part is included only if it is not much larger than the parts being merged.
    A row is thus rewritten only when its part grows by half, so small batches never force a long history's rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None,
        compact_after: int,
    ):
        super().__init__(spark, folder, schema)
        self._compact_after = compact_after

    def _merged(self, folders: list[str]) -> DataFrame:
        return self._read(folders)

    def _tidy(self, batch: int) -> None:
        live_parts = self._live_parts(batch)
        if len(live_parts) <= self._compact_after or self.has(
            f"{_format_part_name(batch)}-*"
        ):
            return
        sizes = [files.size(self.spark, folder) for folder in live_parts.values()]
        start = min(len(live_parts) // 2, len(live_parts) - 2)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        part_name = (
            f"{_format_part_name(batch)}-{list(live_parts)[start]}{_COMPACTED_SUFFIX}"
        )
        self._prepare(
            part_name, partial(self._merged, list(live_parts.values())[start:])
        )()


class SortedTable(CompactedTable):
    """An append-only table with parts sorted by a column, so filters on that column skip most Parquet pages."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sort_by: str,
        schema: StructType | str | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, folder, schema, compact_after)
        self._by = sort_by

    def _merged(self, folders: list[str]) -> DataFrame:
        df = self._read(folders)
        return df.repartitionByRange(self._by, F.xxhash64(*df.columns))

    def _write(
        self, batch: int | str, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> dict:
        return super()._write(
            batch, df.sortWithinPartitions(self._by), folder, partition_by
        )


class KeyedTable(CompactedTable):
    """A merge-on-read table with one row per key, where each batch is applied as an upsert.

    An upsert writes only the changed rows. Batch 0 and the compacted parts, which hold nearly all rows, are
    bucketed by the keys, or by the subset in `bucket_by`. A join on the bucket keys shuffles only the other side.
    """

    kind = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        bucket_by: Sequence[str] | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, folder, schema, compact_after)
        self.keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        self._layout: Buckets | None = None

    def with_buckets(self, num_buckets: int) -> "KeyedTable":
        """Return a copy that writes `num_buckets` buckets. Input already partitioned to match is not reshuffled."""
        table = copy(self)
        table._layout = Buckets(self._bucket_by, num_buckets)
        return table

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one at batch `as_of`. The large base part is only filtered."""
        return self._merged(list(self._live_parts(as_of).values()))

    def all_versions(self) -> DataFrame:
        """Read all stored rows, even superseded ones. For insert-only tables, this equals `read` but skips the join."""
        return super().read()

    def lookup(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows of `read` that match `keys_df`, which must hold distinct bucket key values."""
        folders = list(self._live_parts(as_of).values())
        schema = self._read(folders[:1]).schema
        bucket_specs = {folder: self._buckets(folder) for folder in folders}
        unbucketed_df = self._read(
            [folder for folder in folders if not bucket_specs[folder]], schema
        )
        matched_dfs = [
            _with_part_metadata(unbucketed_df).join(
                keys_df, self._bucket_by, "left_semi"
            )
        ]
        for folder in filter(bucket_specs.get, folders):
            buckets = bucket_specs[folder]
            pruned_df = _with_part_metadata(
                buckets.touched_by(keys_df, buckets.read(self.spark, folder, schema))
            )
            matched_dfs.append(
                pruned_df.join(buckets.aligned(keys_df), self._bucket_by, "left_semi")
            )
        versions_df = reduce(DataFrame.unionByName, matched_dfs)
        return (self._latest(versions_df) if len(folders) > 1 else versions_df).select(
            schema.names
        )

    def _merged(self, folders: list[str]) -> DataFrame:
        base_df = self._read(folders[:1])
        if len(folders) <= 1:
            return base_df
        updates_df = self._read(folders[1:], base_df.schema)
        updated_keys_df = updates_df.select(self.keys)
        if buckets := self._buckets(folders[0]):
            base_df = buckets.read(self.spark, folders[0], base_df.schema)
            updated_keys_df = buckets.aligned(updated_keys_df)
        return self._latest(_with_part_metadata(updates_df)).unionByName(
            base_df.join(updated_keys_df, self.keys, "left_anti")
        )

    def _write(
        self, batch: int | str, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> dict:
        if not _is_bulk(folder):
            return super()._write(batch, df, folder, partition_by) | {"keys": self.keys}
        buckets = self._layout or Buckets.sized_for(self.spark, self._bucket_by)
        buckets.write(df, folder)
        return {"keys": self.keys, "buckets": buckets}

    def _buckets(self, folder: str) -> Buckets | None:
        return Buckets(*self.marker(folder)["buckets"]) if _is_bulk(folder) else None

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return get_top_k_per_group(versions_df, self.keys, [F.desc("_part")], 1).drop(
            "_part", "place"
        )


@dataclass(frozen=True)
class Store:
    """A job's output folder.

    `source` is a fingerprint of the job's input. When it is set, tables already published from the same input
    are reused instead of rebuilt, which lets an interrupted job resume.
    """

    spark: SparkSession
    folder: str
    source: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared checkpoint folder, kept until its scratch scope ends or Spark exits."""
        return cls(spark, create_scratch_folder(spark))

    def section(self, name: str) -> "Store":
        return replace(self, folder=self.path(name))

    def resuming(self, source: str | None) -> "Store":
        return replace(self, source=source)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def publish(
        self, name: str, data: Rows, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table and read it back. Pass a callable if building the DataFrame itself triggers Spark jobs."""
        if self.is_current(name):
            return self.read(name)
        table = VersionedTable(self.spark, self.path(name))
        return table.add((table.last_batch() or 0) + 1, data, partition_by, self.source)

    def publish_bucketed(
        self, name: str, data: Rows, get_buckets: Callable[[], Buckets | None]
    ) -> DataFrame:
        """Publish a bucketed table. The result can be grouped and joined on the bucket keys without a shuffle."""
        table = BucketedVersionedTable(self.spark, self.path(name), get_buckets)
        latest_version = table.last_batch() or 0
        return (
            table.read_batch(latest_version)
            if self.is_current(name)
            else table.add(latest_version + 1, data, source=self.source)
        )

    def is_current(self, name: str) -> bool:
        """Return whether the table's latest version was published from this store's `source`."""
        table = self.appended(name)
        latest_version = None if self.source is None else table.last_batch()
        return (
            latest_version is not None
            and table.source_of(latest_version) == self.source
        )

    def publish_all(self, tables: Mapping[str, Rows]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    (partial(self.publish, *table) for table in tables.items()),
                ),
            )
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table's latest version. An unpublished table raises an error, or is empty if `schema` is given."""
        table = self.appended(name, schema)
        latest_version = table.last_batch()
        return (
            table.read() if latest_version is None else table.read_batch(latest_version)
        )

    def appended(
        self, name: str, schema: StructType | str | None = None
    ) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def keyed(
        self,
        name: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        bucket_by: Sequence[str] | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys, schema, bucket_by)

    def table_names(self) -> list[str]:
        """List all tables with at least one commit. Tables in sections are named `section/table`."""
        names = set()
        for depth in range(1, _MAX_TABLE_DEPTH + 1):
            markers = files.glob(
                self.spark, self.path("*/" * depth + f"*.*/{_COMMIT_MARKER}")
            )
            names.update(
                "/".join(marker.split("/")[-2 - depth : -2]) for marker in markers
            )
        return sorted(names)

    def current(self, name: str) -> DataFrame:
        """Read the current snapshot of a table of any kind."""
        table = self.appended(name)
        marker = table.marker(list(table.parts().values())[-1])
        if marker["kind"] == KeyedTable.kind:
            return self.keyed(name, marker["keys"]).read()
        return (
            self.read(name) if marker["kind"] == VersionedTable.kind else table.read()
        )


def _format_part_name(batch: int | str) -> str:
    return f"{batch:010d}" if isinstance(batch, int) else batch


def _parse_part_name(folder: str) -> str:
    return folder.rpartition("/")[2].partition(".")[0]


def _parse_batch_range(folder: str) -> tuple[str, str]:
    """Return the names of the first and last batches that a part covers."""
    part_name = _parse_part_name(folder)
    last, first = (
        part_name.split("-")[:2]
        if part_name.endswith(_COMPACTED_SUFFIX)
        else (part_name, part_name)
    )
    return first, last


def _is_bulk(folder: str) -> bool:
    """Return whether a part is the initial load (batch 0) or the result of compaction."""
    part_name = _parse_part_name(folder)
    return part_name == _format_part_name(0) or part_name.endswith(_COMPACTED_SUFFIX)


def _with_part_metadata(df: DataFrame) -> DataFrame:
    """Add each row's part and file name as `_part`. Part names are zero-padded, so they sort in batch order."""
    return df.withColumn("_part", F.substring_index("_metadata.file_path", "/", -2))
