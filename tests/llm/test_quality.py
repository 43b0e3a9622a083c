"""Test the quality classifier on held-out labels."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from playloom.llm import production, queries
from playloom.llm.nbsvm import fit_classifier, log_count_ratios
from playloom.llm.quality import fit_quality_model, score_quality
from playloom.llm.tables import read_documents, read_labels
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def test_predicts_held_out_labels_without_leakage(spark, medium_dir):
    docs_df = read_documents(spark, medium_dir)
    labels_df = read_labels(spark, medium_dir)
    scores = queries.quality_scores(spark, medium_dir).collect()
    true_labels = dict(labels_df.drop("toxic").collect())
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in scores
    )
    for label, min_recall in [(1, 0.95), (0, 0.85)]:
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0

    flipped = F.when(production.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    rescored_df = production.fit_and_score_quality(
        docs_df.repartition(3), labels_df.withColumn("quality", flipped)
    )
    assert_same_rows(
        rescored_df.select("doc_id", "score"),
        [(row.doc_id, row.score) for row in scores],
    )


def test_handles_small_training_sample_and_edge_case_rows(spark):
    rows = [
        (
            i,
            (
                generate_text(i, 40)
                if i % 3
                else generate_text(i, 40).replace(" ", "$$$ ")
            ),
        )
        for i in range(120)
    ]
    rows += [(200, None), (201, ""), (None, generate_text(0, 100_000)), rows[1]]
    labels = [(i, int(i % 3 > 0)) for i in range(100)] + [
        (0, 1),
        (None, 0),
        (200, None),
        (201, 7),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "label", "score", "features"
    )
    model = fit_quality_model(
        docs_df,
        make_df(spark, labels, LABELS_SCHEMA),
        max_examples=60,
        max_entries=4000,
    )
    actual = score_quality(docs_df, model).collect()

    assert_extra_columns_preserved(actual)
    assert [row.predicted for row in actual[:120]] == [
        int(i % 3 > 0) for i in range(120)
    ]
    assert (
        actual[120].score == actual[121].score
        and actual[-1] == actual[1]
        and actual[-2].predicted == 1
    )
    assert all(0 <= row.score <= 1 for row in actual)


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [score] * 2


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, make_df(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_separable_examples_satisfy_margin_constraint():
    rng = np.random.default_rng(0)
    labels = np.arange(200) % 2 == 0
    examples = [np.unique([int(label), *rng.integers(2, 40, 6)]) for label in labels]
    ratios = log_count_ratios(examples, labels, 41)
    assert ratios[0] < -2 and ratios[1] > 2 and ratios[40] == 0
    model = fit_classifier(examples, labels, 41, cost=100)
    margins = np.where(labels, 1, -1) * [
        model.margin(features) for features in examples
    ]
    assert margins.min() == pytest.approx(1, abs=0.2)
