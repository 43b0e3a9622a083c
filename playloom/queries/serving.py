"""Serving queries for recommendations, audiences and nearest neighbours from saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playloom.operators import neighbours, recommend, runs
from playloom.operators.cleaning import owned_games
from playloom.operators.factors import Vectors
from playloom.operators.fold_in import fold_in_users
from playloom.operators.popularity import count_players_per_game
from playloom.plans import serving
from playloom.queries.ratings import materialise_pairs
from playloom.queries.shared_sql import (
    CLEAN_CTE,
    SAVED_RUNS_CTE,
    SCORE_EXPR,
    TOP_FIVE_CTE,
)
from playloom.runtime.scratch import materialise
from playloom.sources.store import Store
from playloom.sources.tables import (
    read_feed,
    read_log,
    read_models,
    read_runs,
    read_table,
)


def serve_best_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top five games per user from each experiment's best saved model."""
    return serving.serve_best_models(
        read_runs(spark, data_dir), read_models(spark, data_dir), Store.scratch(spark)
    )


SERVE_BEST_SAVED_MODEL_SQL = f"""
WITH {SAVED_RUNS_CTE}, {TOP_FIVE_CTE},
best AS (
    SELECT DISTINCT ON (experiment) experiment, run_id FROM model_runs JOIN saved USING (run_id)
    WHERE isfinite(rmse) ORDER BY rmse, factor_rank, reg_param, run_id
)
SELECT experiment, user_id, place, run_id, game, predicted_rating FROM best JOIN top_five USING (run_id)"""


def export_nested_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top five games as one nested record per saved model and user, then read the export back."""
    return serving.export_recommendations(
        read_models(spark, data_dir), Store.scratch(spark)
    )


EXPORT_NESTED_RECOMMENDATIONS_SQL = f"""
WITH {TOP_FIVE_CTE}
SELECT run_id, user_id, list(struct_pack(game, predicted_rating) ORDER BY place) AS recommendations
FROM top_five GROUP BY run_id, user_id"""


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top five games from a candidate set based on a sample of exact searches."""
    return recommend.recommend(recommend.shortlisted(read_models(spark, data_dir)))


def recommend_unseen_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each saved model's top five games per user, excluding games already purchased or played."""
    return recommend.recommend(
        read_models(spark, data_dir),
        owned=materialise(owned_games(read_log(spark, data_dir))),
    )


RECOMMEND_UNSEEN_GAMES_SQL = f"""
WITH {CLEAN_CTE}, {TOP_FIVE_CTE}
SELECT run_id, user_id,
    row_number() OVER (PARTITION BY run_id, user_id ORDER BY predicted_rating DESC, game)::INTEGER AS place,
    game, predicted_rating
FROM scores ANTI JOIN used USING (user_id, game) QUALIFY place <= 5"""


def recommend_for_user_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five games to each user in the latest batch, falling back to popular games for cold-start users."""
    feed = read_feed(spark, data_dir)
    latest_batch = feed.filter(
        F.col("batch_no") == feed.agg(F.max("batch_no")).scalar()
    )
    users = materialise(latest_batch.select("user_id").dropna().distinct())
    player_counts = count_players_per_game(read_log(spark, data_dir))
    return recommend.recommend_or_popular(
        read_models(spark, data_dir), users, player_counts
    )


RECOMMEND_FOR_USER_SUBSET_SQL = f"""
WITH {CLEAN_CTE}, {SAVED_RUNS_CTE},
served AS (
    SELECT DISTINCT run_id, user_id FROM saved, interaction_feed
    WHERE user_id IS NOT NULL AND batch_no = (SELECT max(batch_no) FROM interaction_feed)
),
chart AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, game)::INTEGER AS place, game
    FROM played GROUP BY game QUALIFY place <= 5
)
SELECT run_id, user_id, row_number() OVER (PARTITION BY run_id, user_id ORDER BY {SCORE_EXPR} DESC, game)::INTEGER AS place,
    game, 'model' AS source, {SCORE_EXPR} AS predicted_rating
FROM served JOIN user_factors AS u USING (run_id, user_id) JOIN game_factors AS g USING (run_id) QUALIFY place <= 5
UNION ALL SELECT run_id, user_id, place, game, 'popular', NULL
FROM (FROM served ANTI JOIN user_factors USING (run_id, user_id)), chart"""


def game_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's top ten users by predicted rating, excluding users who already own it."""
    return recommend.game_audiences(
        read_models(spark, data_dir),
        materialise(owned_games(read_log(spark, data_dir))),
    )


GAME_AUDIENCES_SQL = f"""
WITH {CLEAN_CTE}, {TOP_FIVE_CTE}
SELECT run_id, game,
    row_number() OVER (PARTITION BY run_id, game ORDER BY predicted_rating DESC, user_id)::INTEGER AS place,
    user_id, predicted_rating
FROM scores ANTI JOIN used USING (user_id, game) QUALIFY place <= 10"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each game is recommended, to show whether a model personalises or repeats a few titles."""
    models = read_models(spark, data_dir)
    return recommend.exposure(models, recommend.recommend(models))


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {TOP_FIVE_CTE}
SELECT run_id, game, count(user_id) AS recommended_users, count(*) FILTER (place = 1) AS first_places,
    100 * count(user_id) / users AS user_share_pct
FROM game_factors JOIN (SELECT run_id, count(*) AS users FROM user_factors GROUP BY ALL) USING (run_id)
LEFT JOIN top_five USING (run_id, game) GROUP BY run_id, game, users"""


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's five nearest neighbours by cosine similarity in each saved model's latent space."""
    return neighbours.find_nearest_neighbours(
        Vectors.of(read_table(spark, data_dir, "game_factors"), "game")
    )


SIMILAR_GAMES_SQL = """
WITH vectors AS (SELECT run_id, game, features::DOUBLE[] AS features FROM game_factors WHERE list_max(features) > 0),
similarities AS (
    SELECT run_id, a.game, b.game AS other_game, list_cosine_similarity(a.features, b.features) AS similarity
    FROM vectors AS a JOIN vectors AS b USING (run_id) WHERE a.game <> b.game
)
SELECT run_id, game,
    row_number() OVER (PARTITION BY run_id, game ORDER BY round(similarity, 9) DESC, other_game)::INTEGER AS place,
    other_game, similarity
FROM similarities QUALIFY place <= 5"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each user of a saved model, avoiding an all-pairs comparison."""
    return neighbours.find_approx_nearest_neighbours(
        read_table(spark, data_dir, "user_factors"), "user_id"
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for users missing from each saved full (all-player) model, without retraining."""
    models = read_models(spark, data_dir)
    reg_params = runs.get_reg_params(read_runs(spark, data_dir), runs.FULL, models)
    return fold_in_users(materialise_pairs(spark, data_dir), models, reg_params)
