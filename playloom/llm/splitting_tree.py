"""Dealing exact quotas of blocks out to shards at random, with a tree of multivariate hypergeometric draws.

A node holds some number of blocks of each source. It draws half of them without replacement for its first child and
leaves the rest to the second. The leaves are then distributed as if all blocks had been shuffled and cut into equal
shards, although only counts were handled. Built-in functions only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.llm.expressions import let, seeded_uniform

_LEVELS_PER_SHUFFLE = 8


def split_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Share the `blocks` of each `source_no` among 2 ** depth shards whose sizes differ by one block at most.

    Returns shard, source_no, first and blocks: the shard makes the source's draws number `first` (from 0) to
    `first + blocks - 1`. The root is one row with an entry per source, so the caller must bound their number.
    """
    share = _share_struct(
        F.col("source_no"), F.lit(0).cast("long"), F.col("blocks").cast("long")
    )
    nodes = quotas.filter(F.col("blocks") > 0).agg(
        F.sort_array(F.collect_list(share)).alias("shares")
    )
    nodes = nodes.withColumn("shard", F.lit(0))
    for level in range(1, depth + 1):
        draws = _sample_half(
            F.col("shares"), F.xxhash64(F.lit(seed), F.lit(level), "shard")
        )
        children = nodes.select(
            "shard",
            F.posexplode(let(draws, _build_child_shares)).alias("side", "shares"),
        )
        nodes = children.select(
            (2 * F.col("shard") + F.col("side")).alias("shard"), "shares"
        )
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(1 << _LEVELS_PER_SHUFFLE, "shard")
    return nodes.select("shard", F.inline("shares"))


def hypergeometric(
    total: Column, marked: Column, drawn: Column, seed: Column
) -> Column:
    """How many of the `marked` items are among `drawn` taken without replacement from `total`.

    It walks the possible outcomes by the ratios of their probabilities and keeps the one with the largest log
    probability plus Gumbel noise. Outcomes too far from the mean to have a chance of e ** -50 are passed over.
    """
    mean = drawn.cast("double") * marked / F.greatest(total, F.lit(1))
    reach = 5 * F.sqrt(F.least(marked, drawn)) + 1
    lowest = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - reach))
    highest = F.least(marked, drawn, F.ceil(mean + reach))

    def state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def bid(height: Column, outcome: Column) -> Column:
        return F.struct(height.alias("height"), outcome.alias("outcome"))

    def consider(so_far: Column, outcome: Column) -> Column:
        noise = -F.log(-F.log(seeded_uniform(seed, outcome)))
        more = (marked - outcome).cast("double") * (drawn - outcome)
        fewer = (outcome + 1).cast("double") * (total - marked - drawn + outcome + 1)
        best = F.greatest(so_far["best"], bid(so_far["log_weight"] + noise, outcome))
        return state(so_far["log_weight"] + F.log(more / fewer), best)

    start = state(F.lit(0.0), bid(F.lit(float("-inf")), lowest))
    return F.aggregate(F.sequence(lowest, highest), start, consider)["best"]["outcome"]


def _sample_half(shares: Column, seed: Column) -> Column:
    """How many blocks of each share fall in a random half of them all: one conditional draw per source."""
    total = F.aggregate(
        shares["blocks"], F.lit(0).cast("long"), lambda so_far, blocks: so_far + blocks
    )

    def urn(left: Column, wanted: Column, drawn: Column) -> Column:
        return F.struct(
            left.alias("left"), wanted.alias("wanted"), drawn.alias("drawn")
        )

    def draw(now: Column, share: Column) -> Column:
        outcome = hypergeometric(
            now["left"],
            share["blocks"],
            now["wanted"],
            F.xxhash64(seed, share["source_no"]),
        )
        left = now["left"] - share["blocks"]
        return let(
            outcome,
            lambda got: urn(
                left, now["wanted"] - got, F.array_append(now["drawn"], got)
            ),
        )

    return F.aggregate(
        shares, urn(total, F.shiftright(total, 1), F.array().cast("array<long>")), draw
    )["drawn"]


def _build_child_shares(drawn: Column) -> Column:
    halves = [
        F.zip_with(
            "shares",
            drawn,
            lambda share, got: _share_struct(share["source_no"], share["first"], got),
        ),
        F.zip_with(
            "shares",
            drawn,
            lambda share, got: _share_struct(
                share["source_no"], share["first"] + got, share["blocks"] - got
            ),
        ),
    ]
    return F.array(
        *[F.filter(half, lambda share: share["blocks"] > 0) for half in halves]
    )


def _share_struct(source_no: Column, first: Column, blocks: Column) -> Column:
    return F.struct(
        source_no.alias("source_no"), first.alias("first"), blocks.alias("blocks")
    )
