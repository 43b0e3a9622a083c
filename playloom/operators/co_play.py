"""Find games played by the same users, using a blocked sparse product of the play matrix with itself.

Games are indexed by popularity and split into blocks. Each user's games are packed into one short array per
block, and each task counts co-occurrences for a pair of blocks (a tile) over a bounded subset of their users.
No task holds a user's entire library or all players of a game, and tasks emit only aggregated counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playloom.functions.stats import quantise_score
from playloom.operators.joins import join_lookup
from playloom.operators.neighbours import SIMILARITY_DECIMALS
from playloom.operators.ordering import get_top_k_per_group
from playloom.operators.ratings import build_frequency_index
from playloom.runtime.scratch import materialise

GAMES_PER_BLOCK = 1024
USERS_PER_TASK = 100_000


def find_co_played_games(
    user_games: DataFrame,
    k: int = 5,
    min_shared_players: int = 2,
    games_per_block: int = GAMES_PER_BLOCK,
    users_per_task: int = USERS_PER_TASK,
) -> DataFrame:
    """Return the top k other games for each game by cosine similarity of their player sets, breaking ties by title.

    All users are included regardless of library size. Games must have at least `min_shared_players` in common.
    """
    games = build_frequency_index(user_games, "game").filter(
        F.col("pairs") >= min_shared_players
    )
    cooccurrences = _count_shared_players(
        _build_library_blocks(user_games, games, games_per_block),
        min_shared_players,
        games_per_block,
        users_per_task,
    )

    symmetric_pairs = cooccurrences.selectExpr(
        "stack(2, first, second, second, first) AS (game_index, other_index)",
        "shared_players",
    )
    other_games = games.select("game_index", "game", "pairs").toDF(
        "other_index", "other_game", "other_pairs"
    )
    enriched_pairs = join_lookup(
        join_lookup(symmetric_pairs, games, "game_index"), other_games, "other_index"
    )
    similarity = F.col("shared_players") / F.sqrt(
        F.col("pairs").cast("double") * F.col("other_pairs")
    )
    sort_keys = [
        quantise_score(F.col("similarity"), SIMILARITY_DECIMALS).desc(),
        "other_game",
    ]
    top_k = get_top_k_per_group(
        enriched_pairs.withColumn("similarity", similarity),
        ["game_index"],
        sort_keys,
        k,
    )
    return top_k.select("game", "place", "other_game", "shared_players", "similarity")


def block_pairs(library_blocks: DataFrame) -> DataFrame:
    """Pair each of a user's blocks with itself and every later block.

    The join key is the user and the later block, which spreads a very large library across tasks to avoid skew.
    """
    left_blocks = library_blocks.select(
        "user_id", "block", "slots", "later"
    ).repartition("user_id", "block")
    exploded_left = left_blocks.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "later"))
    )
    right_blocks = library_blocks.withColumnsRenamed(
        {"block": "later_block", "slots": "later_slots"}
    )
    return exploded_left.join(right_blocks, ["user_id", "later"])


def _build_library_blocks(
    user_games: DataFrame, games: DataFrame, games_per_block: int
) -> DataFrame:
    """Group each user's games by block.

    Returns user_id, `block`, `slots` (game offsets within the block) and `later` (the user's number of later blocks).
    """
    indexed = join_lookup(
        user_games.select("user_id", "game"), games.select("game", "game_index"), "game"
    )
    block = F.expr(f"game_index div {games_per_block}").alias("block")
    slot = (F.col("game_index") % games_per_block).cast("int")
    blocks = indexed.groupBy("user_id", block).agg(F.collect_list(slot).alias("slots"))
    num_later_blocks = (
        F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("block"))) - 1
    )
    return materialise(blocks.withColumn("later", num_later_blocks))


def _count_shared_players(
    library_blocks: DataFrame,
    min_shared_players: int,
    games_per_block: int,
    users_per_task: int,
) -> DataFrame:
    """Count `shared_players` for each pair of game indices, with `first` < `second`."""
    splits_per_block = library_blocks.groupBy("block").agg(
        F.ceil(F.count("*") / users_per_task).alias("shares")
    )
    # A tile has no more users than its less popular block, so that block determines the number of splits.
    partial_counts = (
        block_pairs(join_lookup(library_blocks, splits_per_block, "block"))
        .filter("block < later_block OR size(slots) > 1")
        .withColumn("share", F.pmod(F.xxhash64("user_id"), F.col("shares")))
        .drop("user_id")
        .groupBy("block", "later_block", "share")
        .applyInArrow(
            lambda tile: _count_tile_cooccurrences(
                tile, min_shared_players, games_per_block
            ),
            "first bigint, second bigint, users bigint",
        )
    )
    total_counts = partial_counts.groupBy("first", "second").agg(
        F.sum("users").alias("shared_players")
    )
    return materialise(
        total_counts.filter(F.col("shared_players") >= min_shared_players)
    )


def _count_tile_cooccurrences(
    tile: pa.Table, min_shared_players: int, games_per_block: int
) -> pa.Table:
    """Count the players shared by each game in the tile's first block and each game in its later block."""
    block, later_block, num_splits = (
        tile[name][0].as_py() for name in ("block", "later_block", "shares")
    )
    # An unsplit tile's counts are final, so apply the threshold early to avoid computing and shuffling low counts.
    min_count = min_shared_players if num_splits == 1 else 1
    libraries = tile["slots"].combine_chunks()
    later_libraries = tile["later_slots"].combine_chunks()
    slots = np.asarray(libraries.flatten())
    player_indices = np.asarray(libraries.value_parent_indices())[np.argsort(slots)]
    player_counts = np.bincount(slots)
    candidate_slots = np.flatnonzero(player_counts >= min_count)
    end_offsets = np.cumsum(player_counts)

    counts = np.zeros((len(candidate_slots), games_per_block), dtype=np.int64)
    for row, slot in enumerate(candidate_slots):
        co_played_slots = later_libraries.take(
            player_indices[end_offsets[slot] - player_counts[slot] : end_offsets[slot]]
        ).flatten()
        counts[row] = np.bincount(co_played_slots, minlength=games_per_block)
    rows, columns = np.nonzero(counts >= min_count)
    first = block * games_per_block + candidate_slots[rows]
    second = later_block * games_per_block + columns
    return pa.table(
        {"first": first, "second": second, "users": counts[rows, columns]}
    ).filter(first < second)
