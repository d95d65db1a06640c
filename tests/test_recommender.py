"""Tests for recommender jobs with no SQL equivalent, using brute force or held-out accuracy."""

import itertools
import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from demandlab.operators.factorization import Machine, MachineSettings
from demandlab.plans.recommender import refresh
from demandlab.plans.recommender.features import game_reach_approx
from demandlab.plans.recommender.recommendations import (
    publish_recommendations,
    similar_users_approx,
)
from demandlab.plans.recommender.refresh import (
    fm_warm_start,
    fold_in_new_users,
    warm_start,
)
from demandlab.plans.recommender.scoring import compute_rating_metrics
from demandlab.plans.recommender.training import (
    train_like_classifier,
    train_recommender,
)
from demandlab.session import materialize
from demandlab.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_final_plan,
    read_records,
    rmse,
    to_pandas,
    write_tables,
)

CUTOFF = datetime(2025, 10, 1)
ID_COLUMNS = {"user": "user_id", "game": "game_id", "device": "device"}


def read_distinct_interactions(data_dir):
    rows = read_records(data_dir, "interactions")
    return list({row["interaction_id"]: row for row in rows}.values())


def filter_rated(interactions):
    return [
        row
        for row in interactions
        if row["rating"] is not None and math.isfinite(row["rating"])
    ]


def pair(interaction):
    return interaction["user_id"], interaction["game_id"]


def terms_to_vectors(terms):
    """Return the bias and a mapping from (term, ID) to a [weight, *factors] vector."""
    bias = sum(row["weight"] for row in terms if row["term"] == "bias")
    return float(bias), {
        (row["term"], row[ID_COLUMNS[row["term"]]]): np.array(
            [row["weight"], *row["factors"]]
        )
        for row in terms
        if row["term"] != "bias" and row[ID_COLUMNS[row["term"]]] is not None
    }


def test_rating_model_beats_mean_baseline_and_logs_run(spark, medium_dir, tmp_path):
    scored = to_pandas(train_recommender(spark, medium_dir, str(tmp_path)))
    examples = [
        row
        for row in filter_rated(read_distinct_interactions(medium_dir))
        if None not in pair(row)
    ]
    assert sorted(scored.interaction_id) == sorted(
        row["interaction_id"] for row in examples
    )
    assert np.isfinite(scored.prediction).all()
    train = scored[scored.split == "train"]
    valid = scored[scored.split == "valid"]
    assert len(valid) == math.ceil(0.25 * len(scored))
    valid_rmse = rmse(valid.prediction - valid.rating)
    assert valid_rmse <= 0.75 * rmse(train.rating.mean() - valid.rating)
    (run,) = read_table(spark, str(tmp_path), "runs").collect()
    assert (
        run.metrics["rmse"] == pytest.approx(valid_rmse)
        and run.params["n_factors"] == "8"
    )


def test_like_classifier_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored = to_pandas(train_like_classifier(spark, medium_dir))
    assert scored.probability.between(0, 1).all()
    valid = scored[scored.split == "valid"]
    positives, negatives = (
        valid.probability[valid.liked == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(positives, negatives).mean() >= 0.8
    assert abs(valid.probability.mean() - valid.liked.mean()) <= 0.05


def test_recommended_games_are_unplayed_and_rated_highly_after_cutoff(
    spark, medium_dir
):
    recs = to_pandas(publish_recommendations(spark, medium_dir))
    user_ids = {row["user_id"] for row in read_records(medium_dir, "user_features")} - {
        None
    }
    recs = recs.sort_values(
        ["user_id", "score", "game_id"], ascending=[True, False, True]
    )
    assert set(recs.user_id) == user_ids and list(recs["rank"]) == list(
        range(1, 11)
    ) * len(user_ids)

    interactions = read_distinct_interactions(medium_dir)
    rec_pairs = set(zip(recs.user_id, recs.game_id))
    assert not rec_pairs & {
        pair(row) for row in interactions if row["event_time"] < CUTOFF
    }
    held_out = [
        row for row in filter_rated(interactions) if row["event_time"] >= CUTOFF
    ]
    rec_ratings = [row["rating"] for row in held_out if pair(row) in rec_pairs]
    assert np.mean(rec_ratings) >= np.mean([row["rating"] for row in held_out]) + 0.4


def test_post_cutoff_data_does_not_leak_into_recommendations(
    spark, awkward_dir, tmp_path
):
    overrides = {"rating": 1.0, "segment": "a", "game_type": "a"}
    modified_tables = {
        table: [
            row | overrides if (row["event_time"] or CUTOFF) >= CUTOFF else row
            for row in read_records(awkward_dir, table)
        ]
        for table in ("interactions", "user_features", "game_features")
    }
    settings = MachineSettings(n_passes=2)
    assert_same_rows(
        publish_recommendations(
            spark, write_tables(tmp_path, **modified_tables), settings=settings
        ),
        publish_recommendations(spark, awkward_dir, settings=settings),
    )


@pytest.mark.parametrize("folder, n_steps", [("small_dir", 10), ("awkward_dir", 2)])
def test_warm_start_matches_reference_gradient_descent(
    spark, request, tmp_path, folder, n_steps
):
    data_dir = request.getfixturevalue(folder)
    interactions = filter_rated(read_distinct_interactions(data_dir))
    bias, vectors = terms_to_vectors(read_records(data_dir, "fm_weights"))
    expected = []
    for step in range(n_steps + 1):
        errors, gradients = [], defaultdict(list)
        for row in interactions:
            keys = [(term, row[column]) for term, column in ID_COLUMNS.items()]
            active = {key: vectors[key] for key in keys if key in vectors}
            pairwise_sum = sum(
                a[1:] @ b[1:] for a, b in itertools.combinations(active.values(), 2)
            )
            errors.append(
                bias + sum(v[0] for v in active.values()) + pairwise_sum - row["rating"]
            )
            for key, vector in active.items():
                others_sum = sum(active.values()) - vector
                gradients[key].append(errors[-1] * np.array([1, *others_sum[1:]]))
        expected.append((step, len(interactions), bias, rmse(errors)))
        if step < n_steps:
            bias -= 0.2 * float(np.mean(errors))
            vectors |= {
                k: vectors[k] - 0.2 * np.mean(g, axis=0) for k, g in gradients.items()
            }

    assert_same_rows(
        fm_warm_start(spark, data_dir, str(tmp_path), n_steps=n_steps), expected
    )
    saved_bias, saved_vectors = terms_to_vectors(
        read_table(spark, str(tmp_path), "fm_weights").collect()
    )
    assert saved_bias == pytest.approx(bias) and saved_vectors.keys() == vectors.keys()
    assert all(np.allclose(saved_vectors[key], vectors[key]) for key in vectors)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_fold_in_matches_ridge_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bias, vectors = terms_to_vectors(read_records(data_dir, "fm_weights"))
    equations = defaultdict(list)
    for row in filter_rated(read_distinct_interactions(data_dir)):
        user_id = row["user_id"]
        game_vector = vectors.get(("game", row["game_id"]))
        if (
            user_id is not None
            and ("user", user_id) not in vectors
            and game_vector is not None
        ):
            equations[user_id].append(
                [1, *game_vector[1:], row["rating"] - bias - game_vector[0]]
            )
    expected = []
    for user_id, rows in equations.items():
        system = np.vstack([rows, np.eye(9, 10)])
        weight, *factors = np.linalg.lstsq(system[:, :-1], system[:, -1])[0].tolist()
        expected.append((user_id, len(rows), weight, factors))
    assert_same_rows(fold_in_new_users(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_reach_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    game_users = defaultdict(lambda: defaultdict(list))
    for row in read_distinct_interactions(data_dir):
        if row["game_id"] is not None:
            game_users[row["game_id"]][row["event_time"].date().replace(day=1)].append(
                row["user_id"]
            )
    rows = game_reach_approx(spark, data_dir).collect()
    assert len(rows) == sum(map(len, game_users.values()))
    for game_id, month, n_plays, *estimates in rows:
        users_to_date = [
            user
            for start, users in game_users[game_id].items()
            if start <= month
            for user in users
        ]
        exact_counts = [
            len(set(users) - {None})
            for users in (game_users[game_id][month], users_to_date)
        ]
        assert n_plays == len(game_users[game_id][month])
        assert estimates == pytest.approx(exact_counts, rel=0.04, abs=1)


def test_similar_users_excludes_zero_factor_vectors(spark, awkward_dir):
    _, vectors = terms_to_vectors(read_records(awkward_dir, "fm_weights"))
    user_ids = {
        key
        for (term, key), vector in vectors.items()
        if term == "user" and vector[1:].any()
    }
    neighbors = to_pandas(similar_users_approx(spark, awkward_dir, k=100))
    assert sorted(zip(neighbors.user_id, neighbors.neighbor_id)) == sorted(
        itertools.permutations(user_ids, 2)
    )


def test_rating_metrics_use_skew_join_for_users_and_broadcast_games(
    spark, configure, many_partitions
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.autoBroadcastJoinThreshold": "10k",
        }
    )
    terms_df = spark.range(20_000).selectExpr(
        "case when id < 5 then 'game' when id = 5 then 'device' else 'user' end term",
        "if(id > 5, id, null) user_id",
        "if(id < 5, id, null) game_id",
        "if(id = 5, 'tv', null) device",
        "1d weight",
        "array(0d) factors",
    )
    interactions_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id interaction_id",
        "if(id % 9 > 0, 6, 6 + id div 9) user_id",
        "id % 5 game_id",
        "'tv' device",
        "3 + sin(id) rating",
    )
    users_df = spark.range(20_000).selectExpr("id user_id", "id record_id")
    users_df = users_df.withColumns(
        {"event_time": lit(CUTOFF), "segment": lit("all alike")}
    )
    metrics_df = compute_rating_metrics(
        Machine.from_terms(materialize(terms_df)),
        materialize(interactions_df),
        users_df,
    )
    assert {(row.n, round(row.mse, 3)) for row in metrics_df.collect()} == {
        (100_000, 0.5)
    }
    plan = get_final_plan(metrics_df)
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("skew=true") == 1


def test_warm_start_uses_broadcast_joins_with_many_users(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50000"})
    terms_df = spark.range(20_000).selectExpr(
        "case when id < 5 then 'game' when id = 5 then 'device' else 'user' end term",
        "if(id > 5, id, null) user_id",
        "if(id < 5, id, null) game_id",
        "if(id = 5, 'tv', null) device",
        "sin(id) weight",
        "array(cos(id)) factors",
    )
    interactions_df = spark.range(40_000).selectExpr(
        "id interaction_id",
        "id div 2 user_id",
        "id % 5 game_id",
        "'tv' device",
        "sin(id) rating",
    )
    plans = []
    original_with_errors = refresh._with_errors

    def capture_plan(df, model):
        errors_df = original_with_errors(df, model)
        plans.append(errors_df._jdf.queryExecution().sparkPlan().toString())
        return errors_df

    monkeypatch.setattr(refresh, "_with_errors", capture_plan)
    _, history_df = warm_start(
        Machine.from_terms(materialize(terms_df)), interactions_df, n_steps=1
    )
    before, after = history_df.collect()
    assert after.n == 40_000 and after.rmse < before.rmse
    assert [plan.count("BroadcastHashJoin") for plan in plans] == [2, 2]
