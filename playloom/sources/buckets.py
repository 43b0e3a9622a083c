"""Hash-bucketed Parquet folders that can be joined on their bucket keys without a shuffle.

Spark stores bucketing metadata only in its catalog. Reads and writes therefore register the folder as an external
table for the duration of the call. Dropping that table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playloom.runtime import files

# Below this bucket count, working out which buckets to prune costs more than a full scan.
_PRUNING_THRESHOLD = 32


class Buckets(NamedTuple):
    keys: Sequence[str]
    count: int

    @classmethod
    def sized_for(cls, spark: SparkSession, keys: Sequence[str]) -> "Buckets":
        """Create a spec with one bucket per shuffle partition, or per core if the partition count is unset."""
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        return cls(
            list(keys), int(shuffle_partitions or spark.sparkContext.defaultParallelism)
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys into one partition per bucket."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, folder: str, in_order: bool = False) -> None:
        spark = df.sparkSession
        writer = self.aligned(df).write.bucketBy(self.count, *self.keys)
        if in_order:
            writer = writer.sortBy(*self.keys)
        with _temporary_table(spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=files.qualify_path(spark, folder)
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = (
            files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_table(spark) as table_name:
            bucket_clause = (
                f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
            )
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)

    def touched_by(self, keys_df: DataFrame, bucketed_df: DataFrame) -> DataFrame:
        """Prune the buckets that no key in `keys_df` hashes to, unless there are too few buckets to benefit."""
        if self.count < _PRUNING_THRESHOLD:
            return bucketed_df
        matching_buckets = (
            keys_df.select(F.pmod(F.hash(*self.keys), self.count)).distinct().collect()
        )
        bucket_id_col = F.regexp_extract(
            "_metadata.file_name", r"_(\d+)\.c\d+", 1
        ).cast("int")
        return bucketed_df.filter(
            bucket_id_col.isin([bucket_id for (bucket_id,) in matching_buckets])
        )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"playloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
