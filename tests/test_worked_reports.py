"""Tests for study, run and interaction reports using small hand-computed cases."""

import math
from datetime import date, datetime

from demandlab.cli import discover_jobs
from tests.support import assert_same_rows, day, records, write_tables

JOBS = discover_jobs()
OUTCOME_COLUMNS = "study_id trial_number state objective_values"


def timestamp_at_second(second):
    return datetime(2025, 1, 1, second=second)


def test_sales_calendar_includes_missing_and_restated_days(report):
    sales = [(1, day(1), day(1), 5), (1, day(1), day(1), 5), (2, day(1), day(2), 6)]
    sales += [(3, day(3), day(3), None), (4, datetime(2020, 1, 1), day(1), 9)]
    columns = "store_id category sale_id sale_date received_at units_sold"
    calendar_df = report(
        "fill_sales_calendar",
        daily_sales=records(columns, *[(1, "a", *sale) for sale in sales]),
    )
    assert calendar_df.count() == 1000
    assert_same_rows(
        calendar_df.where("n_records > 0 or year(sale_day) = 2025").drop(
            "store_id", "category"
        ),
        [
            (date(2025, 1, 1), 2, 6),
            (date(2025, 1, 2), 0, None),
            (date(2025, 1, 3), 1, None),
        ],
    )


def test_pareto_front_keeps_ties_and_excludes_dominated_trials(report):
    objectives = [
        [1.0, 1.0],
        [1.0, 1.0],
        [2.0, 3.0],
        [2.0, 1.0],
        [0.0, math.inf],
        [0.0],
    ]
    pareto_df = report(
        "pareto_front",
        studies=records("study_id directions", (1, ["MINIMIZE", "MAXIMIZE"])),
        trials=records(
            OUTCOME_COLUMNS,
            *[(1, n, "COMPLETE", values) for n, values in enumerate(objectives)],
        ),
    )
    assert_same_rows(pareto_df, [(1, n, objectives[n]) for n in (0, 1, 2)])


def test_repeated_trials_compare_params_as_strings_ignoring_key_order(report):
    param_sets = [
        {"a": "1", "b": None},
        {"a": "1.0", "b": None},
        {"b": None, "a": "1"},
        {},
        {},
    ]
    trials = [
        (1, n, "COMPLETE", [n + 0.5], params) for n, params in enumerate(param_sets)
    ]
    duplicates_df = report(
        "repeated_trials", trials=records(f"{OUTCOME_COLUMNS} params", *trials)
    )
    assert_same_rows(duplicates_df, [(1, 0, 2, 2, 0.5, 2.5)])


def test_study_timeline_treats_adjacent_trials_as_non_overlapping(report):
    intervals = [(0, 10), (5, 20), (10, 15), (30, 31), (40, 40)]
    trials = [
        (n, 1, timestamp_at_second(start), timestamp_at_second(end))
        for n, (start, end) in enumerate(intervals)
    ]
    columns = "trial_id study_id started_at completed_at"
    timeline_df = report("study_timeline", trials=records(columns, *trials))
    assert_same_rows(
        timeline_df,
        [(1, 4, timestamp_at_second(0), timestamp_at_second(31), 31.0, 21.0, 2)],
    )


def test_gap_to_best_objective_reaches_zero_as_trial_budget_grows(report):
    trials = [(1, 0, 3.0), (1, 5, 2.0), (2, 10, 1.0), (2, 30, 4.0)]
    studies = [(1, "j", ["MINIMIZE"]), (2, "j", ["MAXIMIZE"])]
    curve_df = report(
        "trial_budget_curve",
        studies=records("study_id job_name directions", *studies),
        trials=records(
            OUTCOME_COLUMNS,
            *[(study_id, n, "COMPLETE", [value]) for study_id, n, value in trials],
        ),
    )
    assert_same_rows(
        curve_df.select("budget", "n_started", "n_reached", "mean_gap"),
        [
            (5, 1, 0, 0.5),
            (10, 1, 1, 0.0),
            (20, 2, 1, 0.375),
            (30, 2, 1, 0.375),
            (50, 2, 2, 0.0),
        ],
    )


def test_variance_is_explained_by_param_that_determines_objective(report):
    trials = [
        (
            1,
            n,
            "COMPLETE",
            [float(n >= 6)],
            {"x": str(n), "side": "ab"[n % 2], "fixed": "1"},
        )
        for n in range(12)
    ]
    variance_df = report(
        "param_variance_explained", trials=records(f"{OUTCOME_COLUMNS} params", *trials)
    )
    assert_same_rows(
        variance_df.drop("study_id", "n"),
        [("x", True, 4, 1.0), ("side", False, 2, 0.0), ("fixed", True, 1, None)],
    )


def test_trial_counts_as_pruned_at_last_step_with_finite_value(report):
    trials = [
        (1, 1, "PRUNED", {0: 4.0, 1: math.nan}),
        (2, 1, "COMPLETE", {0: 1.0, 1: 0.5}),
    ]
    columns = "trial_id study_id state intermediate"
    curves_df = report("intermediate_value_curves", trials=records(columns, *trials))
    assert_same_rows(
        curves_df, [(1, 0, 2, 1.0, 2.5, 4.0, 1), (1, 1, 1, 0.5, 0.5, 0.5, 0)]
    )


def test_runs_in_or_descended_from_cycle_have_no_root(report):
    parent_by_run = {"a": "gone", "b": "a", "c": "b", "x": "y", "y": "x", "z": "x"}
    lineage_df = report(
        "run_lineage", runs=records("run_id parent_run_id", *parent_by_run.items())
    )
    rooted_rows = [(run_id, "a", depth, 3) for depth, run_id in enumerate("abc")]
    assert_same_rows(
        lineage_df, rooted_rows + [(run_id, None, None, None) for run_id in "xyz"]
    )


def test_overview_separates_deleted_run_storage_and_includes_empty_experiments(report):
    runs = [
        ("a", 1, "active", "FINISHED", day(1)),
        ("b", 1, "deleted", "FAILED", day(2)),
    ]
    artifacts = [
        ("a", "x", b"12"),
        ("a", "y", None),
        ("b", "x", b"123"),
        ("gone", "x", b"1"),
    ]
    overview_df = report(
        "experiment_overview",
        experiments=records("experiment_id experiment_name", (1, "used"), (2, "idle")),
        runs=records("run_id experiment_id lifecycle_stage status start_time", *runs),
        run_artifacts=records("run_id path content", *artifacts),
    )
    assert_same_rows(
        overview_df,
        [
            (1, "used", 1, 1, 1, 0, day(1), 2, 1, 2, 3),
            (2, "idle", 0, 0, 0, 0, None, 0, 0, 0, 0),
        ],
    )


def test_artifact_path_collision_resolves_to_latest_active_run(report):
    runs = [
        ("a", "active", 2),
        ("b", "active", 2),
        ("c", "active", 1),
        ("d", "deleted", 3),
    ]
    content_by_run = {"a": b"1", "b": b"1", "c": b"123", "d": b"12345"}
    path = "study_db/s.db"
    collisions_df = report(
        "artifact_path_collisions",
        runs=records(
            "run_id experiment_id lifecycle_stage start_time",
            *[(run_id, 1, stage, day(start_day)) for run_id, stage, start_day in runs],
        ),
        run_artifacts=records(
            "path run_id content", *[(path, *item) for item in content_by_run.items()]
        ),
    )
    assert_same_rows(collisions_df, [(1, path, 3, 2, "b", 4)])


def test_only_plain_decimal_pairs_are_parsed_as_predictions(report):
    content_by_run = {
        "a": b"label,prediction\r\n1,2\r\n\r\n5,2\n1e3,1\n1,2,3",
        "b": b"label,prediction",
    }
    artifacts = [
        (run_id, "eval/predictions.csv", content)
        for run_id, content in content_by_run.items()
    ]
    assert_same_rows(
        report(
            "evaluate_logged_predictions",
            run_artifacts=records("run_id path content", *artifacts),
        ),
        [
            ("a", 2, 2, 5.0, math.sqrt(5), 2.0, -0.25),
            ("b", 0, 0, None, None, None, None),
        ],
    )


def test_numbered_prediction_files_are_evaluated_together(spark, tmp_path):
    line_by_suffix = {
        "-00000.csv": b"1,2",
        "-00001.csv": b"5,2",
        ".csv": b"7,7",
        "-old.csv": b"9,0",
    }
    artifacts = [
        ("a", f"eval/predictions{suffix}", b"header\n" + line)
        for suffix, line in line_by_suffix.items()
    ]
    data_dir = write_tables(
        tmp_path, run_artifacts=records("run_id path content", *artifacts)
    )
    for numbered, expected in ((True, (2, 5.0)), (False, (1, 0.0))):
        metrics_df = JOBS["evaluate_logged_predictions"](
            spark, data_dir, numbered=numbered
        )
        assert_same_rows(metrics_df.select("n", "mse"), [expected])


def test_point_in_time_join_ignores_future_records_and_does_not_forward_fill_nulls(
    report,
):
    users = [
        (1, 7, day(2), "old", 1.0),
        (2, 7, day(2), None, 2.0),
        (3, 7, day(4), "new", 3.0),
    ]
    features_df = report(
        "point_in_time_features",
        interactions=records(
            "interaction_id user_id game_id event_time",
            *[(n, 7, 8, day(n)) for n in (1, 2, 5)],
        ),
        user_features=records("record_id user_id event_time segment balance", *users),
        game_features=records(
            "record_id game_id event_time price", (9, 8, day(5), math.inf)
        ),
    )
    assert_same_rows(
        features_df.drop("game_type"),
        [(1, *[None] * 5), (2, 2, None, 2.0, None, None), (5, 3, "new", 3.0, 9, None)],
    )


def test_interactions_aggregate_to_one_row_per_user_and_game(report):
    interactions = [
        (1, 1, day(1), 30, 2.0),
        (1, 1, day(1), 30, 2.0),
        (2, 1, day(1), -10, 4.0),
    ]
    interactions += [(3, 1, day(2), None, math.nan), (4, 2, day(3), None, None)]
    columns = "user_id interaction_id game_id event_time stake_cents rating"
    features_df = report(
        "user_game_features",
        interactions=records(columns, *[(7, *row) for row in interactions]),
    )
    assert_same_rows(
        features_df,
        [
            (7, 1, 3, 2, 20, 2, 3.0, 4.0, day(1), day(2), 0.75),
            (7, 2, 1, 1, 0, 0, None, None, day(3), day(3), 0.25),
        ],
    )


def test_recommendations_exclude_played_games_and_break_ties_by_lowest_id(report):
    weights = [("bias", None, None, 1.0, [0.0]), ("user", 7, None, 0.5, [2.0])]
    game_terms = {1: (9.0, 9.0), 2: (0.0, 1.0), 3: (2.0, 0.0), 4: (0.0, 2.0)}
    weights += [
        ("game", None, game_id, weight, [factor])
        for game_id, (weight, factor) in game_terms.items()
    ]
    recommendations_df = report(
        "recommend_top_games",
        fm_weights=records("term user_id game_id weight factors", *weights),
        interactions=records("interaction_id user_id game_id", (1, 7, 1)),
    )
    assert_same_rows(
        recommendations_df, [(7, 1, 4, 5.5), (7, 2, 2, 3.5), (7, 3, 3, 3.5)]
    )


def test_rating_errors_are_reported_by_latest_segment_and_overall(report):
    weights = [("bias", None, 2.0, [0.0]), ("user", 7, 1.0, [0.0])]
    users = [(1, 7, day(1), "old"), (2, 7, day(2), "new")]
    errors_df = report(
        "fm_rating_errors",
        fm_weights=records("term user_id weight factors", *weights),
        interactions=records("interaction_id user_id rating", (1, 7, 5.0), (2, 8, 1.0)),
        user_features=records("record_id user_id event_time segment", *users),
    )
    assert_same_rows(
        errors_df.drop("rmse"),
        [
            ("segment", "new", 1, 4.0, 2.0, None),
            ("segment", "", 1, 1.0, 1.0, None),
            ("all", "", 2, 2.5, 1.5, 0.375),
        ],
    )


def make_scored_trials(*param_sets):
    """Build completed trials for one study, with sequential IDs and objective values from 0."""
    rows = [
        (n, 1, n, "COMPLETE", [float(n)], params) for n, params in enumerate(param_sets)
    ]
    return records(f"trial_id {OUTCOME_COLUMNS} params", *rows)


def test_param_slices_bin_equal_numbers_together_regardless_of_format(report):
    param_sets = (
        {"x": value} for value in ("1", "1e0", "2", "10", "-3", "auto", "NaN")
    )
    assert_same_rows(
        report("param_slices", trials=make_scored_trials(*param_sets)),
        [
            (1, "x", 0, 1, -3.0, -3.0, 4.0, 4.0, 4.0),
            (1, "x", 1, 2, 1.0, 1.0, 0.5, 0.0, 1.0),
            (1, "x", 3, 1, 2.0, 2.0, 2.0, 2.0, 2.0),
            (1, "x", 4, 1, 10.0, 10.0, 3.0, 3.0, 3.0),
        ],
    )


def test_single_param_trials_still_affect_contour_bins(report):
    param_sets = [
        {"a": "2", "B": "5"},
        {"a": "2", "B": "5"},
        {"a": "3", "B": "4"},
        {"a": "1"},
    ]
    assert_same_rows(
        report("param_contours", trials=make_scored_trials(*param_sets, {"a": "0"})),
        [(1, "B", "a", 1, 1, 2, 0.5), (1, "B", "a", 0, 2, 1, 2.0)],
    )


def test_param_coordinates_sort_non_numeric_values_first_and_use_midrank_for_ties(
    report,
):
    expected_positions = {"10": 0.875, "9": 0.5, "9.0": 0.5, "auto": 0.125}
    assert_same_rows(
        report(
            "param_coordinates",
            trials=make_scored_trials(*({"x": value} for value in expected_positions)),
        ),
        [
            (1, n, "x", *item, float(n))
            for n, item in enumerate(expected_positions.items())
        ],
    )


def test_artifact_manifest_distinguishes_study_databases_from_similar_paths(report):
    paths = [
        "study_db/a b%.db",
        "study_db/.db",
        "study_db/x/y.db",
        "old_study_db/a.db",
        "_DONE",
    ]
    artifacts = [("r", path, b"abc") for path in (*paths, "../outside")]
    artifacts += [("r", "unreadable", None), ("unknown", "study_db/a.db", b"abc")]
    manifest_df = report(
        "list_run_artifacts",
        runs=records(
            "run_id experiment_id lifecycle_stage", ("r", 1, "deleted"), ("s", 1, None)
        ),
        run_artifacts=records("run_id path content", *artifacts),
    )
    assert_same_rows(
        manifest_df,
        [
            ("r", "study_db/a b%.db", 1, "study_db", 3, True, True),
            ("r", "study_db/.db", 1, "study_db", 3, True, False),
            ("r", "study_db/x/y.db", 1, "study_db", 3, True, False),
            ("r", "old_study_db/a.db", 1, "old_study_db", 3, True, False),
            ("r", "_DONE", 1, "_DONE", 3, False, False),
        ],
    )
