"""Queries for preparing the recommender's training data and computing baselines that need no model."""

from pyspark.sql import DataFrame, SparkSession

from playloom.functions.log import is_valid_row
from playloom.operators import co_play, evaluation, ratings
from playloom.operators.dense_core import dense_core
from playloom.operators.popularity import (
    count_players_per_game,
    recommend_popular_unowned,
)
from playloom.plans import training
from playloom.queries.shared_sql import CLEAN_CTE, INDICES_CTE, PAIRS_CTE
from playloom.runtime.scratch import materialise
from playloom.sources.store import Store
from playloom.sources.tables import read_log


def materialise_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the played user-game pairs in a scratch table for queries that read them more than once."""
    return materialise(ratings.build_play_pairs(read_log(spark, data_dir)))


def indexed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-game pair with dense, frequency-ordered indices and log-scaled hours as its rating."""
    return _with_indices(spark, data_dir).drop("game_count")


INDEXED_RATINGS_SQL = f"""
WITH {INDICES_CTE}
SELECT user_id, game, user_id_index, game_index, hours, rating
FROM pairs JOIN user_indices USING (user_id) JOIN game_indices USING (game)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user-game pair to the training or test set using a deterministic 80/20 split."""
    return training.publish_split(
        ratings.build_play_pairs(read_log(spark, data_dir)).drop("hours"),
        Store.scratch(spark),
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who played more than five games, with their game counts."""
    return ratings.active_users(ratings.build_play_pairs(read_log(spark, data_dir)))


ACTIVE_USERS_SQL = f"WITH {PAIRS_CTE} SELECT DISTINCT user_id, game_count FROM pairs WHERE game_count > 5"


def active_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the indexed ratings to active users, preserving the indices assigned over all pairs."""
    return _with_indices(spark, data_dir).filter(ratings.is_active())


ACTIVE_RATINGS_SQL = f"""
WITH {INDICES_CTE}
SELECT user_id, game, user_id_index, game_index, hours, rating, game_count
FROM pairs JOIN user_indices USING (user_id) JOIN game_indices USING (game) WHERE game_count > 5"""


def active_filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data the activity filter retains and removes at each threshold from 0 to 20."""
    return ratings.compute_filter_effect(materialise_pairs(spark, data_dir))


ACTIVE_FILTER_EFFECT_SQL = f"""
WITH {PAIRS_CTE},
kept AS (
    SELECT threshold::INTEGER AS threshold, count(DISTINCT user_id) AS active_users, count(game) AS active_rows,
        count(DISTINCT game) AS active_games, (SELECT count(DISTINCT user_id) FROM pairs) AS total_users,
        (SELECT count(*) FROM pairs) AS total_rows
    FROM range(21) AS thresholds(threshold) LEFT JOIN pairs ON game_count > threshold GROUP BY threshold
)
SELECT threshold, total_users, active_users, 100 * active_users / nullif(total_users, 0) AS active_percentage,
    total_rows, active_rows, 100 - 100 * active_rows / nullif(total_rows, 0) AS reduction_pct, active_games,
    100 * (1 - active_rows / nullif(active_users * active_games, 0)) AS sparsity_pct
FROM kept"""


def dense_play_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest training set where every user has more than five games and every game at least three users."""
    return dense_core(materialise_pairs(spark, data_dir))


DENSE_PLAY_CORE_SQL = f"""
WITH RECURSIVE {PAIRS_CTE},
passes AS (
    SELECT user_id, game, hours, 0::BIGINT AS user_games, 0::BIGINT AS game_users, false AS settled FROM pairs
    UNION ALL
    SELECT *, bool_and(user_games > 5 AND game_users >= 3) OVER () FROM (
        SELECT user_id, game, hours, count(*) OVER (PARTITION BY user_id) AS user_games,
            count(*) OVER (PARTITION BY game) AS game_users
        FROM passes WHERE NOT settled
    ) QUALIFY user_games > 5 AND game_users >= 3
)
SELECT * EXCLUDE (settled) FROM passes WHERE settled"""


def game_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the leave-one-out game mean rating as a baseline for the full and filtered models."""
    return evaluation.game_mean_baseline(materialise_pairs(spark, data_dir))


GAME_MEAN_BASELINE_SQL = f"""
WITH {PAIRS_CTE},
errors AS (
    SELECT population, rating, rating - avg(rating) OVER (
        PARTITION BY population, game ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS miss
    FROM (VALUES ('full', 0), ('filtered', 5)) AS populations(population, threshold)
    LEFT JOIN pairs ON game_count > threshold
)
SELECT population, count(rating) AS pairs, count(miss) AS predictions, sqrt(avg(miss ** 2)) AS rmse,
    avg(abs(miss)) AS mae
FROM errors GROUP BY ALL"""


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most popular games, by player count, that each user does not already own."""
    log = read_log(spark, data_dir)
    return recommend_popular_unowned(
        log.filter(is_valid_row()), count_players_per_game(log)
    )


POPULARITY_RECOMMENDATIONS_SQL = f"""
WITH {CLEAN_CTE},
chart AS (
    SELECT game, count(*) AS players, row_number() OVER (ORDER BY count(*) DESC, game) AS chart_place
    FROM played GROUP BY game
),
reach AS (SELECT user_id, unnest(range(1, count(*) + 6)) AS chart_place FROM clean GROUP BY user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY chart_place)::INTEGER AS place, game, players
FROM reach JOIN chart USING (chart_place) ANTI JOIN used USING (user_id, game) QUALIFY place <= 5"""


def co_played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's five most similar games by cosine similarity of their player sets."""
    return co_play.find_co_played_games(materialise_pairs(spark, data_dir))


CO_PLAYED_GAMES_SQL = f"""
WITH {PAIRS_CTE},
sized AS (SELECT user_id, game, count(*) OVER (PARTITION BY game) AS players FROM pairs),
shared AS (
    SELECT a.game, b.game AS other_game, count(*) AS shared_players,
        count(*) / sqrt(a.players * b.players) AS similarity
    FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.game <> b.game
    GROUP BY a.game, b.game, a.players, b.players HAVING count(*) >= 2
)
SELECT game, row_number() OVER (PARTITION BY game ORDER BY round(similarity, 9) DESC, other_game)::INTEGER AS place,
    other_game, shared_players, similarity
FROM shared QUALIFY place <= 5"""


def _with_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = materialise_pairs(spark, data_dir)
    return ratings.with_indices(
        pairs, *training.publish_mappings(pairs, Store.scratch(spark))
    )
