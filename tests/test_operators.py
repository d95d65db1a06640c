"""Tests for relational operators, using brute-force references and skewed keys."""

import hashlib
import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from demandlab.operators.ancestry import find_roots
from demandlab.operators.blocks import sum_over_blocks
from demandlab.operators.dominance import filter_non_dominated
from demandlab.operators.joins import as_of_join, lookup_join
from demandlab.operators.least_squares import fit_linear
from demandlab.operators.ranking import (
    top_per_group,
    with_running_min,
    with_running_sums,
)
from demandlab.session import create_local_df
from tests.support import assert_same_rows, get_final_plan

pytestmark = pytest.mark.usefixtures("many_partitions")
KEYS = ["hot"] * 6 + [None, None, "", "z"]


def test_running_aggregates_span_partitions(spark):
    rng = Random(1)
    rows = [
        (rng.choice(KEYS), i, rng.choice([None, *range(-9, 9)])) for i in range(300)
    ]
    df = create_local_df(spark, rows, "key string, step int, x int")

    def get_values(key, end=math.inf):
        return [x for k, step, x in rows if k == key and step < end and x is not None]

    assert_same_rows(
        with_running_sums(df, ["key"], ["step"], "x"),
        [
            (k, step, x, sum(get_values(k, step)), sum(get_values(k)))
            for k, step, x in rows
        ],
    )
    assert_same_rows(
        with_running_min(df, ["key"], ["step"], "x"),
        [(k, step, x, min(get_values(k, step), default=None)) for k, step, x in rows],
    )


def test_running_sum_distributes_single_group_across_partitions(spark):
    sums_df = with_running_sums(spark.range(20_000), [], ["id"], "id")
    rows = sums_df.select("id", "id_before", spark_partition_id()).collect()
    assert all(prefix_sum == n * (n - 1) // 2 for n, prefix_sum, _ in rows)
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < len(rows) / 2
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_applies_partial_limit_before_final_ranking(spark, k):
    df = spark.range(9000).withColumn("key", col("id") < 2)
    top_df = top_per_group(df, ["key"], [desc("id")], k)
    expected = [(1, True, 1), (0, True, 2)] + [
        (9000 - r, False, r) for r in range(1, k + 1)
    ]
    assert_same_rows(top_df, expected)
    assert re.search("WindowGroupLimit.*Partial|_salt", get_final_plan(top_df))


def test_lookup_join_splits_skewed_partitions_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 5 > 0, 0, nullif(id, 5)) key", "id"
    )
    counts_df = df.groupBy("key").count()
    result_df = (
        lookup_join(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.min("count"))
    )
    assert (None, 5, 1) in result_df.collect()
    assert "skew=true" in get_final_plan(result_df)


@pytest.mark.parametrize("limit", [0, 8, 500])
def test_as_of_join_is_consistent_for_short_and_long_histories(spark, limit):
    rng, times = Random(2), [None, *range(30)]
    versions = [
        (rng.choice(KEYS), rng.choice(times), i, i % 3 or None) for i in range(70)
    ]
    probes = [(rng.choice([*KEYS, "new"]), rng.choice(times)) for _ in range(200)]

    def lookup_as_of(key, time):
        candidates = [
            v for v in versions if None not in (key, time, v[1]) and v[0] == key
        ]
        return max((v for v in candidates if v[1] <= time), default=[None] * 4)[2:]

    probes_df = create_local_df(spark, probes, "key string, time int")
    history_df = create_local_df(
        spark, versions, "key string, time int, record int, value int"
    )
    joined_df = as_of_join(probes_df, history_df, "key", "time", "record", limit)
    assert_same_rows(joined_df, [(*probe, *lookup_as_of(*probe)) for probe in probes])


def test_pareto_front_with_two_to_four_objectives(spark):
    rng = Random(3)
    points = [
        (n, [float(rng.randrange(12)) for _ in range(n)]) for n in (2, 3, 4) * 120
    ]
    points += [
        (0, [a * 1.0, b * 1.0, 20.0 - a - b]) for a in range(9) for b in range(9)
    ]
    rows = [(index, *point) for index, point in enumerate(points)]

    def is_dominated(group, costs):
        candidates = [other for g, other in points if g == group and other != costs]
        return any(
            all(a <= b for a, b in zip(candidate, costs)) for candidate in candidates
        )

    df = create_local_df(spark, rows, "id int, g int, costs array<double>")
    expected = [row for row in rows if not is_dominated(*row[1:])]
    assert_same_rows(filter_non_dominated(df, ["g"], "costs"), expected)


def test_find_roots_resolves_long_chain_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1100)]
    cycles = [(2000, 2000), (2001, 2003), (2002, 2001), (2003, 2002), (2004, 2003)]
    edges_df = create_local_df(
        spark, [*chain, *cycles, (3000, None)], "id int, parent int"
    )
    expected = [(node, 0, node) for node in range(1100)] + [(3000, 3000, 0)]
    assert_same_rows(find_roots(edges_df, "id", "parent"), expected)


@pytest.mark.parametrize("limit", [0, 10**9])
def test_block_sums_with_and_without_shuffle(spark, monkeypatch, limit):
    monkeypatch.setattr("demandlab.operators.blocks.MAX_COLLECTED_CELLS", limit)
    array = np.arange(30_000.0).reshape(3, -1)
    shapes = dict.fromkeys(range(3), array.shape)
    totals = sum_over_blocks(
        spark.range(0, 10, 1, 4),
        lambda row: [(row["id"] % 2, row["id"] * array)],
        shapes,
    )
    assert all(
        np.array_equal(totals[model], n * array) for model, n in enumerate([20, 25, 0])
    )


def test_block_sums_are_merged_before_collecting_to_driver(spark, collected_sums):
    array = np.arange(1024.0)
    totals = sum_over_blocks(
        spark.range(0, 8, 1, 8), lambda _: [(0, array)], {0: array.shape}
    )
    assert np.array_equal(totals[0], 8 * array)
    (table,) = collected_sums
    assert table.num_rows == 1 and table.nbytes < array.nbytes


def test_linear_fit_is_accurate_with_large_offset_and_null_if_rank_deficient(spark):
    rng = np.random.default_rng(4)
    a, b, noise = rng.normal(size=(3, 80))
    label = 2 * a - 3 * b + noise
    b_by_group = {
        "free": b + 1e6,
        "constant": np.full(80, 0.1),
        "dependent": 1 - 0.3 * a,
    }
    rows = [
        (group, *row)
        for group, values in b_by_group.items()
        for row in zip(a, values, label)
    ]
    df = create_local_df(spark, rows, "g string, a double, b double, label double")
    fits = fit_linear(df, ["g"], [col("a"), col("b")], col("label"))
    fits = {fit.g: fit for fit in fits.collect()}

    solution, (rss,), *_ = np.linalg.lstsq(np.column_stack([np.ones(80), a, b]), label)
    assert fits["free"].coefficients == pytest.approx(solution[1:], rel=1e-8)
    assert fits["free"].rmse == pytest.approx(math.sqrt(rss / 80), rel=1e-8)
    assert fits["constant"][1:] == fits["dependent"][1:] == (80, None, None, None)
