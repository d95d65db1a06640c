"""Tests for job outputs and quarantine tables, using small hand-calculated examples."""

import math

import pytest

from demandlab.cli import discover_jobs
from demandlab.sources.store import Store
from tests.support import assert_same_rows, day, records, write_tables

JOBS = discover_jobs()


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Provide a job runner that returns (result, store). All calls share one output directory."""

    def run_job(job_name, **tables):
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        return JOBS[job_name](spark, data_dir, str(tmp_path)), Store(
            spark, str(tmp_path)
        )

    return run_job


def test_merge_keeps_first_study_per_file_and_quarantines_name_conflicts(run):
    studies = [
        (1, "f", "a"),
        (2, "f", "b"),
        (3, "g", "c"),
        (4, "h", "c"),
        (5, "i", "b"),
    ]
    trials = [
        (1, 0, "FAIL"),
        (1, 1, "RUNNING"),
        (2, 0, "FAIL"),
        (3, 0, "FAIL"),
        (5, 7, "PRUNED"),
    ]
    merged_df, store = run(
        "merge_study_archive",
        studies=records("study_id source_file study_name", *studies),
        trials=records("study_id trial_number state", *trials, (9, 0, "FAIL")),
    )
    assert_same_rows(
        merged_df.select("study_name", "source_file", "trial_number", "state"),
        [("a", "f", 0, "FAIL"), ("a", "f", 1, "RUNNING"), ("b", "i", 7, "PRUNED")],
    )
    assert_same_rows(store.read("name_conflicts"), [("c", "g", 3), ("c", "h", 4)])


def test_lists_only_active_runs_of_configured_experiments(run):
    runs = [("r1", 1, "active", {"rmse": 2.0}), ("r2", 1, "active", {"rmse": math.inf})]
    runs += [("r3", 1, "deleted", None), ("r4", 2, "active", None)]
    runs_df, store = run(
        "experiment_runs",
        tuning_configs=records("experiment_name", ["e"], ["e"], ["gone"]),
        experiments=records("experiment_id experiment_name", (1, "e"), (2, "E")),
        runs=records("run_id experiment_id lifecycle_stage metrics", *runs),
    )
    assert_same_rows(runs_df.select("run_id", "rmse"), [("r1", 2.0), ("r2", None)])
    assert_same_rows(store.read("unknown_experiments"), [("gone",)])


def test_malformed_category_list_is_reported(run):
    selected_df, store = run(
        "select_job_categories",
        tuning_configs=records(
            "job_name category", ("good", '["a", "a"]'), ("bad", "a")
        ),
        daily_sales=records("sale_id category", (1, "a"), (1, "a"), (2, "A")),
    )
    assert_same_rows(selected_df.select("job_name", "sale_id"), [("good", 1)])
    assert_same_rows(store.read("invalid_configs").select("job_name"), [("bad",)])


def test_feature_records_with_null_key_or_event_time_are_rejected(run):
    users = [(1, 7, day(2)), (2, 7, day(1)), (3, None, day(1)), (3, None, day(1))]
    latest_df, store = run(
        "ingest_feature_groups",
        user_features=records("record_id user_id event_time", *users),
        game_features=records("record_id game_id event_time", (1, 1, None)),
        interactions=records("interaction_id user_id event_time", (1, 7, day(1))),
    )
    assert_same_rows(latest_df, [("user", 7, 1, day(2), 2)])
    null_columns = {"user": "user_id", "game": "event_time", "interaction": "game_id"}
    for group, column in null_columns.items():
        assert_same_rows(
            store.read(f"{group}_rejected").select("reason"), [[f"{column} is null"]]
        )


def test_feature_map_covers_all_encoded_indices(run):
    interactions = [
        (1, 20, 5, "tv", 4.0),
        (2, 10, 5, None, 1.0),
        (3, 30, 6, "tv", None),
    ]
    vectors_df, store = run(
        "fm_encode_interactions",
        interactions=records(
            "interaction_id user_id game_id device rating", *interactions
        ),
        user_features=[],
        game_features=[],
    )
    assert_same_rows(
        vectors_df.select("label", "feature_indices"), [(4.0, [3, 4, 5]), (1.0, [2, 4])]
    )
    assert_same_rows(
        store.read("feature_map").select(
            "feature_index", "user_id", "game_id", "device"
        ),
        [
            (2, 10, None, None),
            (3, 20, None, None),
            (4, None, 5, None),
            (5, None, None, "tv"),
        ],
    )


def test_optimization_history_respects_study_direction(spark, tmp_path):
    values = enumerate([2.0, 3.0, 1.0])
    trials = [
        (study_id, number, "COMPLETE", [value])
        for number, value in values
        for study_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        studies=records("study_id directions", (1, ["MINIMIZE"]), (2, ["MAXIMIZE"])),
        trials=records("study_id trial_number state objective_values", *trials),
    )
    history_df = JOBS["optimization_history"](spark, data_dir).orderBy(
        "study_id", "trial_number"
    )
    assert [row.best_so_far for row in history_df.collect()] == [2, 2, 1, 2, 3, 3]


def test_auc_gives_half_credit_for_tied_scores(spark, tmp_path):
    interactions = [
        (1, 1, 1, 5.0),
        (2, 2, 1, 4.0),
        (3, 2, 1, 3.5),
        (4, 3, 1, 1.0),
        (5, 1, 1, None),
    ]
    weights = [
        ("user", user_id, weight, [0.0]) for user_id, weight in ((1, 2.0), (2, 1.0))
    ]
    data_dir = write_tables(
        tmp_path,
        interactions=records("interaction_id user_id game_id rating", *interactions),
        fm_weights=records("term user_id weight factors", *weights),
    )
    assert_same_rows(JOBS["fm_like_auc"](spark, data_dir), [(1, 2, 2, 3.5 / 4)])
