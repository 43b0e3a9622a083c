"""Latent-factor models represented as DataFrames, keyed by run and by the original user ids and game titles.

Newly trained and persisted models share this representation, so the same operators evaluate and serve both,
and a single job can process any number of runs.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playloom.runtime.parallel import run_concurrently


@dataclass(frozen=True)
class Vectors:
    """User or game factors for a set of runs. `rows` holds run_id, the `key` column and features.

    `counts` is each run's vector count when last computed, and is used to size tasks. `width` is the maximum rank.
    """

    rows: DataFrame
    key: str
    counts: Mapping[str, int]
    width: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Vectors":
        """Build from a factor table, computing `counts` and `width`. Collects one row per run to the driver."""
        stats_df = df.groupBy("run_id").agg(
            F.count("*").alias("vectors"), F.max(F.size("features")).alias("width")
        )
        run_stats = stats_df.collect()
        counts = {row.run_id: row.vectors for row in run_stats}
        return cls(
            df.select("run_id", key, "features"),
            key,
            counts,
            max((row.width for row in run_stats), default=1),
        )

    @property
    def key_type(self) -> str:
        return self.rows.schema[self.key].dataType.simpleString()

    def of_runs(self, run_ids: Collection[str]) -> "Vectors":
        counts = {
            run_id: count for run_id, count in self.counts.items() if run_id in run_ids
        }
        return replace(
            self,
            rows=self.rows.filter(F.col("run_id").isin(list(counts))),
            counts=counts,
        )

    def only(self, keys_df: DataFrame) -> "Vectors":
        """Filter to the users or games in `keys_df`, which should have no duplicate keys."""
        return replace(
            self, rows=self.rows.join(keys_df.select(self.key), self.key, "left_semi")
        )

    def renamed(self, key: str) -> "Vectors":
        return replace(self, rows=self.rows.withColumnRenamed(self.key, key), key=key)


@dataclass(frozen=True)
class FactorModels:
    """User and game vectors for a set of runs. A user's score for a game is the dot product of their features."""

    users: Vectors
    games: Vectors

    @classmethod
    def of(cls, user_factors: DataFrame, game_factors: DataFrame) -> "FactorModels":
        jobs = [
            partial(Vectors.of, user_factors, "user_id"),
            partial(Vectors.of, game_factors, "game"),
        ]
        return cls(*run_concurrently(user_factors.sparkSession, jobs))

    @property
    def run_ids(self) -> list[str]:
        """The sorted ids of saved runs, meaning those with both user and game factors."""
        return sorted(self.users.counts.keys() & self.games.counts.keys())

    def of_runs(self, run_ids: Collection[str]) -> "FactorModels":
        return FactorModels(self.users.of_runs(run_ids), self.games.of_runs(run_ids))

    def for_users(self, users: DataFrame) -> "FactorModels":
        return replace(self, users=self.users.only(users))
