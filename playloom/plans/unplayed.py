"""Predict which purchases will stay unplayed using an interpretable logistic regression model."""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.functions.log import USER_GAME_KEY
from playloom.operators.cleaning import matrix_cells
from playloom.operators.joins import Lookup, join_lookups
from playloom.operators.ratings import with_split
from playloom.runtime.scratch import materialise
from playloom.sources.store import Store

METRICS = (
    "game_unplayed_odds",
    "game_purchases",
    "buyer_unplayed_odds",
    "buyer_purchases",
)

_ENTITY_KEYS = {"game": "game", "buyer": "user_id"}
# Pseudo-count used to smooth each game's or buyer's unplayed rate towards the overall base rate.
_PRIOR_PURCHASES = 3


def predict_unplayed(log: DataFrame, store: Store) -> DataFrame:
    """Publish `unplayed_predictions`: every purchase with its `split`, label and `probability` of staying unplayed.

    Also saves the logistic regression model and publishes its `metric_weights` and `test_errors`, which compares it
    with a baseline that always predicts the training base rate. Falls back to that baseline unless the training set
    contains both classes.
    """
    purchased_cells = matrix_cells(log).filter(F.col("purchases") > 0)
    purchases = materialise(
        with_split(
            purchased_cells.select(*USER_GAME_KEY, (~F.col("played")).alias("unplayed"))
        )
    )
    base_rate = (
        purchases.filter(_is_train())
        .agg(F.coalesce(F.avg(_label_column()), F.lit(0.0)))
        .first()[0]
    )
    if 0 < base_rate < 1:
        scored = _fit_and_predict(
            materialise(with_purchase_metrics(purchases, base_rate)), store
        )
    else:
        scored = purchases.withColumn("probability", F.lit(base_rate))
    predictions = store.publish(
        "unplayed_predictions",
        scored.select(*USER_GAME_KEY, "unplayed", "split", "probability"),
    )

    prediction_cols = {
        "model_error": F.col("probability"),
        "train_share_error": F.lit(base_rate),
    }
    mse_exprs = (
        F.avg((prediction - _label_column()) ** 2).alias(name)
        for name, prediction in prediction_cols.items()
    )
    store.publish(
        "test_errors",
        predictions.filter(~_is_train()).agg(
            F.count("*").alias("test_rows"), *mse_exprs
        ),
    )
    return predictions


def with_purchase_metrics(purchases: DataFrame, base_rate: float) -> DataFrame:
    """Add the log-scaled METRICS features. Odds use leave-one-out training counts to prevent target leakage."""
    lookups, metrics = [], {}
    for entity, key in _ENTITY_KEYS.items():
        counts_expr = F.struct(
            F.count("*").alias("all"),
            F.count_if(_is_train()).alias("known"),
            F.count_if(_is_train() & F.col("unplayed")).alias("unplayed"),
        )
        lookups.append(
            Lookup(
                purchases.groupBy(key).agg(counts_expr.alias(f"{entity}_counts")), key
            )
        )
        counts = F.col(f"{entity}_counts")
        train_flag = _is_train().cast("int")
        unplayed = (
            counts["unplayed"]
            - train_flag * _label_column()
            + _PRIOR_PURCHASES * base_rate
        )
        metrics[f"{entity}_unplayed_odds"] = F.log(
            unplayed / (counts["known"] - train_flag + _PRIOR_PURCHASES - unplayed)
        )
        metrics[f"{entity}_purchases"] = F.log(counts["all"])
    return (
        join_lookups(purchases, *lookups)
        .withColumns(metrics)
        .select(*purchases.columns, *METRICS)
    )


def _fit_and_predict(features_df: DataFrame, store: Store) -> DataFrame:
    dataset = features_df.withColumns(
        {"features": array_to_vector(F.array(*METRICS)), "label": _label_column()}
    )
    model_path = store.path(f"unplayed_models/{uuid.uuid4().hex}")
    LogisticRegression(regParam=1e-3, tol=1e-4).fit(dataset.filter(_is_train())).save(
        model_path
    )
    model = LogisticRegressionModel.load(model_path)

    weights = [
        F.struct(
            F.lit(name).alias("metric"),
            weight.alias("weight"),
            (weight * F.stddev(name)).alias("per_deviation"),
        )
        for name, weight in zip(METRICS, map(F.lit, model.coefficients.tolist()))
    ]
    weights_df = features_df.filter(_is_train()).agg(F.array(*weights).alias("weights"))
    store.publish(
        "metric_weights",
        weights_df.select(F.inline("weights"), F.lit(model_path).alias("model_path")),
    )
    return model.transform(dataset).withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def _is_train() -> Column:
    return F.col("split") == "train"


def _label_column() -> Column:
    return F.col("unplayed").cast("double")
