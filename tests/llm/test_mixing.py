"""Test that source mixing meets its targets and that the splitting tree samples from the correct distribution."""

from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from playloom.llm.mixing import MixtureConfig, cyclic_weights, plan_mixture
from playloom.llm.splitting_tree import hypergeometric, split_quotas
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_in_plan,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, text string"
ROWS = [
    *[(i, "web", generate_text(i, 5 + i % 60)) for i in range(200)],
    *[
        (
            200 + i,
            ["Books", "news", "zines", None][i % 4],
            generate_text(i, 10 + i * (i % 4)),
        )
        for i in range(24)
    ],
    *[(300, "news", "said\ttwice \n")] * 2,
    *[
        (301, "blank", " "),
        (302, "web", None),
        (None, "web", "no id"),
        (303, "émigré", generate_text(0, 5000)),
    ],
]


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        per_weight = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * per_weight > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def count_words_by_source(rows) -> Counter:
    counts = Counter()
    for _, source, text, *_ in rows:
        counts[source] += len((text or "").split())
    return counts


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    docs_df = with_conflicting_columns(make_df(spark, ROWS, SCHEMA), "shard", "weight")
    config = MixtureConfig(block_words=50, min_shards=4)
    sizes = count_words_by_source(ROWS)
    mixture = plan_mixture(docs_df, cyclic_weights(docs_df, (5, 2, 1)), config)
    report = mixture.report().collect()
    mixed = mixture.rows().collect()
    targets = reference_targets(sizes)
    assert len(report) == len(ROWS) and 1 < sum(
        targets[source] == 3 * sizes[source] for source in sizes
    ) < len(sizes)
    assert_extra_columns_preserved(mixed)
    assert_no_python_in_plan(mixture.rows())

    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
    for source, target in targets.items():
        sampled_words = sum(row.taken for row in report if row.source == source)
        assert (
            sampled_words == count_words_by_source(mixed)[source]
            and abs(sampled_words - target) < 2
        )
    originals = {doc_id: text for doc_id, _, text in ROWS}
    assert all(originals[row.doc_id].startswith(row.text) for row in mixed)
    assert {row.shard for row in mixed} == {0, 1, 2, 3}

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    docs_df = make_df(other_session, ROWS[::-1], SCHEMA)
    assert_same_rows(
        plan_mixture(docs_df, cyclic_weights(docs_df, (5, 2, 1)), config).report(),
        report,
    )


def test_whole_documents_are_not_truncated_and_unweighted_sources_are_excluded(spark):
    weights_df = make_df(
        spark,
        [("web", 1.0), ("news", 0.0), ("absent", 9.0)],
        "source string, weight double",
    )
    config = MixtureConfig(share=0.25, whole_documents=True, min_shards=1)
    mixed = (
        plan_mixture(make_df(spark, ROWS, SCHEMA), weights_df, config).rows().collect()
    )
    assert {tuple(row[:3]) for row in mixed} < {row for row in ROWS if row[1] == "web"}
    assert (
        abs(
            count_words_by_source(mixed).total()
            - count_words_by_source(ROWS).total() / 4
        )
        <= 33
    )


def test_handles_empty_input(spark):
    docs_df = make_df(spark, [], SCHEMA)
    mixture = plan_mixture(
        docs_df, cyclic_weights(docs_df, (1,)), MixtureConfig(min_shards=2)
    )
    assert mixture.rows().isEmpty() and mixture.report().isEmpty()


def test_split_quotas_assigns_each_block_once_and_balances_shards(spark):
    quotas = {1: 3000, 2: 700, 3: 1, 4: 0}
    allocations = split_quotas(
        make_df(spark, quotas.items(), "source_no int, blocks long"), 4, seed=1
    ).collect()
    for source_no, blocks in quotas.items():
        source_rows = [row for row in allocations if row.source_no == source_no]
        assert sorted(
            i for row in source_rows for i in range(row.first, row.first + row.blocks)
        ) == [*range(blocks)]
    assert {
        sum(row.blocks for row in allocations if row.shard == shard)
        for shard in range(16)
    } == {231, 232}
    block_counts = [row.blocks for row in allocations if row.source_no == 2]
    assert len(set(block_counts)) > 4 and all(
        20 < blocks < 70 for blocks in block_counts
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (F.lit(value).cast("long") for value in (20, 14, 9))
    counts = dict(
        spark.range(20_000)
        .groupBy(hypergeometric(population, successes, draws, F.col("id")))
        .count()
        .collect()
    )
    expected = {k: comb(14, k) * comb(6, 9 - k) / comb(20, 9) for k in range(3, 10)}
    assert {k: count / 20_000 for k, count in counts.items()} == pytest.approx(
        expected, abs=0.012
    )
