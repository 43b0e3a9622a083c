"""Mixing sources to target weights into shuffled shards. Built-in functions only.

Each source is laid out as a stream of words: its documents in a random order, repeated for as many epochs as its
target asks. The stream is cut into blocks, a splitting tree says how many blocks of which source each shard gets,
the shards draw those from a permutation of the source's blocks, and every shard is shuffled by itself.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playloom.functions.stats import is_finite
from playloom.llm.expressions import WHITESPACE_CHARS, word_count
from playloom.llm.resources import shuffle_partitions
from playloom.llm.rows import ROW_KEY, pack_rows, row_key, unpack_rows, join_on_row_key
from playloom.llm.splitting_tree import split_quotas
from playloom.runtime.scratch import materialise

# The table of sources is handled by one task, so a recipe with more of them is refused.
MAX_SOURCES = 10_000

# A prime above any number of blocks, so that multiplying by it permutes the block numbers.
_STRIDE = (1 << 61) - 1


@dataclass(frozen=True)
class MixtureConfig:
    """The mix holds `share` times the words of the corpus and no document more than `max_epochs` times.

    A source's last document is cut to meet the target to the word; with `whole_documents` it is instead taken or
    left, whichever is nearer. A document goes where the block with its first word goes. There are 2 ** n shards:
    at least `min_shards`, and enough to hold at most `shard_blocks` blocks each.
    """

    share: float = 1.0
    max_epochs: int = 3
    whole_documents: bool = False
    block_words: int = 1024
    shard_blocks: int = 4096
    min_shards: int = 8
    seed: int = 42


@dataclass(frozen=True)
class Mixture:
    """A planned mix. It holds no text, so a plan can be inspected for the price of one scan."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def rows(self) -> DataFrame:
        """The mix: a row per document and epoch, with `epoch` and `shard`, grouped by shard and shuffled within it."""
        drawn = join_on_row_key(
            pack_rows(self.docs, row_key("doc_id", "source", "text")), self.draws
        )
        shuffled = drawn.repartition("shard").sortWithinPartitions("shard", "turn")
        text = F.col("row.text")
        taken = F.when(F.col("words") == F.col("size"), text).otherwise(
            _truncate_to_words(text, F.col("words"))
        )
        return unpack_rows(
            shuffled, {"text": taken, "epoch": F.col("epoch"), "shard": F.col("shard")}
        )

    def report(self) -> DataFrame:
        """For every input row: doc_id, size, source_size, target, words `taken`, source and the `shards` it is in."""
        taken = self.draws.groupBy(*ROW_KEY).agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        rows = self.sizes.join(taken, ROW_KEY, "left").join(
            F.broadcast(self.sources), "source_key"
        )
        return rows.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("source_key.source"),
            F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
        )


def plan_mixture(
    docs: DataFrame, weights: DataFrame, recipe: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Plan a mix in which the words of each `source` follow the `weight` that `weights` gives it.

    A target beyond `max_epochs` times its source is held there, and the excess is shared again by weight. Null is a
    source like any other. Nothing is taken of a source without a positive weight, nor of null and blank texts.
    Repeated rows all count and are drawn together. The plan depends on the rows and the seed, not on their layout.
    """
    size = word_count("text").alias("size")
    measured = docs.select(
        *row_key("doc_id", "source", "text"), "doc_id", _source_key(), size
    )
    sizes = materialise(
        measured.groupBy(*measured.columns).agg(F.count("*").alias("copies"))
    )
    sources = materialise(_compute_quotas(_source_sizes(sizes, weights), recipe))
    draws = _select_document_epochs(sizes, sources, recipe).join(
        _assign_blocks_to_shards(sources, recipe), ["source_no", "block"]
    )
    turn = F.xxhash64(F.lit(recipe.seed), "epoch", *ROW_KEY).alias("turn")
    return Mixture(
        docs,
        sizes,
        sources,
        draws.select(*ROW_KEY, "epoch", "size", "words", "shard", turn),
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A weight per source: the cycle's values in turn, for the sources in code point order with null last."""
    sources = _enforce_source_limit(docs.select("source").distinct())
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.lit([float(weight) for weight in cycle])[place % len(cycle)]
    )


def _source_key() -> Column:
    """The source inside a struct, in which null equals null."""
    return F.struct("source").alias("source_key")


def _enforce_source_limit(sources: DataFrame) -> DataFrame:
    sources = materialise(sources)
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return sources


def _source_sizes(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = sizes.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size")
    )
    positive = weights.filter((F.col("weight") > 0) & is_finite(F.col("weight")))
    given = positive.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return _enforce_source_limit(totals.join(given, "source_key", "left"))


def _compute_quotas(sources: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Each source's `target`, and its quota as a whole number of `budget` words and of `blocks`.

    Sources reach their ceilings in the order of ceiling over weight. If the first k are held there, the rest get
    (all words - those ceilings) / (their weights) per unit of weight, and the right k is the one that gives most.
    """
    weight = F.col("weight")
    ceiling = F.when(
        weight.isNotNull(), F.col("source_size") * recipe.max_epochs
    ).otherwise(0)
    by_room = Window.orderBy(F.try_divide(ceiling, weight), "source_key")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()

    unplaced = recipe.share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(ceiling).over(earlier), F.lit(0)
    )
    offers = sources.withColumn("per_weight", unplaced / F.sum(weight).over(rest))
    target = F.least(
        ceiling.cast("double"), weight * F.max("per_weight").over(everything)
    )
    source_no = F.row_number().over(Window.orderBy("source_key"))
    targets = offers.select(
        "source_key",
        source_no.alias("source_no"),
        "source_size",
        target.alias("target"),
    )
    budget = F.round("target").cast("long")
    return targets.withColumns(
        {"budget": budget, "blocks": F.ceil(budget / recipe.block_words)}
    )


def _select_document_epochs(
    sizes: DataFrame, sources: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """A row per document and epoch within its source's budget, with the `words` taken and its `block`."""
    placed = _with_offsets(sizes.filter(F.col("size") > 0), recipe.seed).join(
        F.broadcast(sources), "source_key"
    )
    repeated = placed.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(recipe.max_epochs - 1)))
    )
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    room = F.floor((F.col("budget") - start) / F.col("copies"))
    size = F.col("size")
    words = (
        F.when(2 * room >= size, size)
        if recipe.whole_documents
        else F.least(size, room)
    )
    return repeated.withColumns(
        {"words": words, "block": F.floor(start / recipe.block_words)}
    ).filter("words > 0")


def _with_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add the `offset` in words of each document in a random order of its source.

    The order is cut into stretches by its leading bits, so that no task sees a whole source.
    """
    bits = (8 * shuffle_partitions(sizes.sparkSession)).bit_length()
    lot = F.xxhash64(F.lit(seed), *ROW_KEY)
    drawn = sizes.withColumns(
        {
            "lot": lot,
            "stretch": F.shiftright(lot, 64 - bits),
            "span": F.expr("size * copies"),
        }
    )

    def before(partition: Sequence[str], *order: str) -> Column:
        earlier = (
            Window.partitionBy(*partition)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("span").over(earlier), F.lit(0))

    stretch = ["source_key", "stretch"]
    totals = drawn.groupBy(*stretch).agg(F.sum("span").alias("span"))
    starts = totals.select(*stretch, before(["source_key"], "stretch").alias("start"))
    return drawn.join(starts, stretch).withColumn(
        "offset", F.col("start") + before(stretch, "lot", *ROW_KEY)
    )


def _assign_blocks_to_shards(sources: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """The `shard` of every `block` of every source. Different draws of a source give different blocks."""
    total = sources.agg(F.sum("blocks")).first()[0] or 0
    depth = (
        max(recipe.min_shards, math.ceil(total / recipe.shard_blocks)) - 1
    ).bit_length()
    shares = materialise(split_quotas(sources, depth, recipe.seed))
    numbers = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    draws = shares.select("shard", "source_no", F.explode(numbers).alias("draw"))
    moved = F.col("draw").cast("decimal(15)") * _STRIDE + F.xxhash64(
        F.lit(recipe.seed), "source_no"
    )
    block = F.pmod(moved, F.col("blocks")).cast("long").alias("block")
    return draws.join(F.broadcast(sources), "source_no").select(
        "source_no", block, "shard"
    )


def _truncate_to_words(text: Column, count: Column) -> Column:
    word_ends = f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"
    return F.array_join(F.slice(F.split(text, word_ends), 1, count.cast("int")), "")
