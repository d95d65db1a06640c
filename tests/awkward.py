"""Generators for small input tables with many edge-case values.

All data is synthetic, including the deliberately corrupted files and malformed strings.
"""

import math
from datetime import datetime, timedelta
from random import Random

from tests.databases import build_study_file, set_wal_flag

BASE_ID = 2**40
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = ["a", "A", "a ", "", "é", "é", "￿", "\U0001f3b2", "a/b=%20"]
# Covers New York's DST gap and overlap, and both sides of the cutoff dates.
EDGE_CASE_TIMESTAMPS = [
    datetime(2021, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 8, 4, 12),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 9, 2, 30, 0, 999),
    datetime(2025, 9, 30, 23, 59, 59),
    datetime(2025, 10, 1),
    datetime(2025, 11, 30, 20),
    datetime(2025, 11, 30, 21),
]
SEARCH_SPACE = [
    ("n_trees", "int", 1.0, 4.0, True, None),
    ("max_depth", "int", 2.0, 2.0, False, None),
    ("learning_rate", "float", 1e-5, 0.5, True, None),
    ("feature_subset", "categorical", None, None, None, ["all", "third"]),
]
NUMERIC_PARAM_VALUES = ["1", "1.0", "+2.", "-.5", "3.2e-05", "-0", "0", "7"]
NON_NUMERIC_PARAM_VALUES = [None, "1e999", " 1", "1\n", "NaN", "0x10", "1f", "all"]
PREDICTION_FILES = [
    b"",
    b"label,prediction",
    b"label,prediction\r\n1,2\r\n\r\n1,2\r\n-3.5,0",
    b"1,2\n4,5\n4,6\n",
    b"h\n1,2\r\r\n1.,2\n+1,2\n1e3,2\n1,2,3\n 1,2\n\xd9\xa1,2\n7,8\r",
    None,
]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables. As in real inputs, IDs repeat only in exact duplicate rows."""
    random = Random(seed)
    generators = (
        _generate_demand_tables,
        _generate_tracking_tables,
        _generate_archive_tables,
        _generate_recommender_tables,
    )
    return {
        name: rows for generate in generators for name, rows in generate(random).items()
    }


def _generate_rows(
    random: Random, n_rows: int, id_column: str, **column_values: list
) -> list[dict]:
    return [
        {
            id_column: BASE_ID + index,
            **{name: random.choice(values) for name, values in column_values.items()},
        }
        for index in random.sample(range(n_rows), n_rows)
    ]


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return rows + random.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)


def _generate_demand_tables(random: Random) -> dict:
    prices = [round(random.uniform(5, 90), 3) for _ in range(60)] + [
        0.0,
        -4.0,
        *NON_FINITE_VALUES,
    ]
    sales = _generate_rows(
        random,
        900,
        "sale_id",
        store_id=[-1, BASE_ID, BASE_ID, BASE_ID, BASE_ID + 1],
        sale_date=EDGE_CASE_TIMESTAMPS,
        category=["a"] * 12 + ["é"] * 5 + EDGE_CASE_STRINGS,
        price=prices,
        competitor_price=prices,
        discount_pct=[0, 5, 15, 25] * 6 + [100, 110, -5, None],
        is_weekend=[0, 1] * 15 + [2, None],
        is_promo=[0, 0, 1] * 10 + [-1, None],
        marketing_spend=[0.0, 0.1, 0.7, 1.0] * 15 + [-0.5, 1.8, *NON_FINITE_VALUES],
        avg_rating=[0.1, 3.5, 4.25, 5.0] * 15 + NON_FINITE_VALUES,
        stock_level=["low", "medium", "high"] * 12 + ["LOW", None, *EDGE_CASE_STRINGS],
        units_sold=[*range(-2, 60), None],
        received_at=EDGE_CASE_TIMESTAMPS[:3],
    )
    valid_sale = dict(
        sales[0], price=10.0, competitor_price=9.0, marketing_spend=0.1, avg_rating=4.1
    )
    valid_sale |= dict(
        discount_pct=0, is_weekend=0, is_promo=0, stock_level="low", units_sold=7
    )
    sales += [valid_sale | {"sale_id": -1, "category": "lone"}]
    sales += [
        valid_sale | {"sale_id": index, "category": "flat"} for index in range(60)
    ]
    base_profile = dict(
        base_demand=400.0, price_min=9.0, price_max=149.0, price_sensitivity=-0.2
    )
    base_profile |= dict(promo_boost=150.0, weekend_boost=80.0)
    configs = [
        ("good", ' ["a", "\\u00e9", "a", "lone", "flat", "absent"] ', "3", "a", ".3"),
        ("again", '["a"]', "02", "é", "0.5"),
        ("", "[]", "1", "unknown", "0.5"),
        ("numbers", '["a", 1]', "0", "a", "0.5"),
        ("nulls", '["a", null]', "-1", "", "0.5"),
        ("quotes", "['a']", "2.5", "a", "0.5"),
        ("trailing", '["a"] x', "9" * 30, "a", "0.5"),
        ("whole", '["A"]', "5", "a", "1"),
    ]
    config_columns = (
        "job_name",
        "category",
        "n_trials",
        "experiment_name",
        "test_size",
    )
    return {
        "daily_sales": _add_duplicates(random, sales),
        "category_profiles": [
            {"category": c, **base_profile} for c in ("a", "é", "", "flat", "z")
        ],
        "tuning_configs": [
            dict(zip(config_columns, config), search_space=SEARCH_SPACE)
            for config in configs
        ],
    }


def _generate_tracking_tables(random: Random) -> dict:
    run_ids = [f"{index:032x}" for index in range(120)]
    metrics = [
        {"rmse": value, "mae": value}
        for value in [1.0, 1.0, 0.5, 2.0] * 2 + NON_FINITE_VALUES
    ]
    runs = _generate_rows(
        random,
        len(run_ids),
        "run_id",
        experiment_id=[BASE_ID] * 8 + [BASE_ID + 1, BASE_ID + 3, BASE_ID + 4, 7],
        parent_run_id=[None, "gone", *run_ids[::6]],
        status=["FINISHED"] * 5 + ["FAILED", "finished"],
        lifecycle_stage=["active"] * 5 + ["deleted", "Active"],
        start_time=EDGE_CASE_TIMESTAMPS[5:9],
        end_time=[None, *EDGE_CASE_TIMESTAMPS],
        params=[None, {}, {"category": "x", "learning_rate": None}, {"Category": "y"}],
        metrics=[None, {"RMSE": 0.1}, *metrics],
    )
    parent_ids = [None, *run_ids[:69], run_ids[70], run_ids[72], run_ids[71]]
    for index, run in enumerate(runs):
        run["run_id"] = run_ids[index]
        run["parent_run_id"] = (
            parent_ids[index] if index < len(parent_ids) else run["parent_run_id"]
        )

    valid_file = build_study_file(("cut", 9))
    invalid_files = [
        None,
        b"",
        b"junk" * 99,
        b"S",
        valid_file[:5000],
        valid_file[:-7],
        build_study_file(),
    ]
    invalid_files.append(
        build_study_file(("old", 1), then="ALTER TABLE trials DROP COLUMN state")
    )
    edge_case_paths = [
        "_SUCCESS",
        ".meta",
        "model/m.gz",
        "models",
        "my_study_db.txt",
        "study_db/.db",
    ]
    edge_case_paths += [
        "study_db/x/y.db",
        "study_db/A.DB",
        "study_db//a.db",
        "study_db/../up.db",
    ]
    edge_case_paths += [
        "/study_db",
        "study_db_old/[1] 50% 図.db",
        "model/study_db/z.db",
    ]
    artifacts = []
    for index, run_id in enumerate(run_ids[::2] + ["unknown"]):
        study_name = random.choice(
            [f"study-{index}"] * 6 + EDGE_CASE_STRINGS[:3] + ["twice"] * 3
        )
        content = build_study_file(
            (study_name, random.choice([0, 2, 8])), *[("0-side", 3)] * (index % 2)
        )
        content = invalid_files[index // 4 % 8] if index % 4 == 0 else content
        content_by_path = {
            path: random.choice([None, b"", b"x", b"yy"]) for path in edge_case_paths
        }
        content_by_path = dict(random.sample(sorted(content_by_path.items()), 3))
        content_by_path["eval/predictions.csv"] = PREDICTION_FILES[
            index % len(PREDICTION_FILES)
        ]
        file_name = random.choice(["shared", f"_{index}", f".{index}", f"{index} é"])
        content_by_path[f"study_db/{file_name}.db"] = (
            set_wal_flag(content) if index % 4 == 1 else content
        )
        artifacts += [
            dict(
                run_id=run_id,
                path=path,
                content=content,
                uploaded_at=random.choice(EDGE_CASE_TIMESTAMPS[:2]),
            )
            for path, content in content_by_path.items()
        ]
    experiments = [
        dict(experiment_id=BASE_ID + i, experiment_name=name)
        for i, name in enumerate(EDGE_CASE_STRINGS)
    ]
    return {"experiments": experiments, "runs": runs, "run_artifacts": artifacts}


def _generate_archive_tables(random: Random) -> dict:
    directions = [
        ["MINIMIZE"],
        ["MAXIMIZE", "MINIMIZE"],
        ["MINIMIZE", "MAXIMIZE", "other"],
        ["MAXIMIZE"],
    ]
    studies = _generate_rows(
        random,
        16,
        "study_id",
        source_file=list("stuvwxyz"),
        job_name=["good", "good", "again", "numbers", "", None, "unknown"],
        attrs=[None, {"note": None}],
    )
    for study in studies:
        index = study["study_id"] - BASE_ID
        study |= {
            "study_name": EDGE_CASE_STRINGS[index % 7],
            "directions": (directions + [[]])[index % 5],
        }
    trials = _generate_rows(
        random,
        700,
        "trial_id",
        study_id=[BASE_ID + index for index in [0, 0, 0, 1, 1, 2, 2, *range(12), 99]],
        state=["COMPLETE"] * 9
        + ["PRUNED", "PRUNED", "FAIL", "RUNNING", "WAITING", "complete"],
        started_at=[None, *EDGE_CASE_TIMESTAMPS],
        completed_at=[None, *EDGE_CASE_TIMESTAMPS],
    )
    values = [0.0, -0.0, 1.0, 2.0, -3.5, 0.1, 1e9] * 5 + NON_FINITE_VALUES
    for number, trial in enumerate(trials):
        n_values = len((directions + [[]])[(trial["study_id"] - BASE_ID) % 5]) + (
            number % 11 == 0
        )
        params = {
            "x": random.choice(NUMERIC_PARAM_VALUES),
            "X": random.choice(NUMERIC_PARAM_VALUES + NON_NUMERIC_PARAM_VALUES),
        }
        params |= {"n_trials": random.choice(["1", None]), "x.y": "4"}
        trial |= {
            "trial_number": number // 10 if number % 10 == 0 else 70 + number,
            "objective_values": (
                random.choices(values, k=n_values) if number % 13 else None
            ),
            "params": (
                dict(random.sample(list(params.items()), number % 5))
                if number % 7
                else None
            ),
            "intermediate": {
                step: random.choice(values) for step in range(-1, number % 4)
            },
        }
    return {"studies": studies, "trials": trials}


def _generate_recommender_tables(random: Random) -> dict:
    user_ids = [-5, 0, *range(BASE_ID, BASE_ID + 22)]
    game_ids = [-1, 0, *range(BASE_ID, BASE_ID + 16)]
    dst_timestamps = [
        EDGE_CASE_TIMESTAMPS[6] + timedelta(minutes=minute)
        for minute in range(0, 150, 2)
    ]
    amounts = [0.0, -0.0, 2.5, -1.0, 1e12, *NON_FINITE_VALUES]
    user_records = _generate_rows(
        random,
        200,
        "record_id",
        user_id=[BASE_ID] * 25 + [None, *user_ids[:-3]],
        event_time=[None, *EDGE_CASE_TIMESTAMPS] * 3 + dst_timestamps,
        segment=[None, "", "a", "A"],
        market=[None, *EDGE_CASE_STRINGS],
        balance=amounts,
    )
    game_records = _generate_rows(
        random,
        50,
        "record_id",
        game_id=[None, *game_ids[:-2]],
        event_time=[None, *EDGE_CASE_TIMESTAMPS],
        game_type=[None, *EDGE_CASE_STRINGS],
        price=amounts,
    )
    interactions = _generate_rows(
        random,
        500,
        "interaction_id",
        user_id=[BASE_ID] * 14 + [None, *user_ids[1:]],
        game_id=[BASE_ID] * 9 + [None, *game_ids],
        event_time=EDGE_CASE_TIMESTAMPS * 6 + dst_timestamps,
        device=[None, *EDGE_CASE_STRINGS],
        stake_cents=[None, -300, 0, 2**40],
        rating=[1.0, 3.5, 4.0, 5.0] * 3 + NON_FINITE_VALUES,
        received_at=EDGE_CASE_TIMESTAMPS,
    )
    feature_keys = [("user", "user_id", user_id) for user_id in [None, *user_ids[::2]]]
    feature_keys += [("game", "game_id", game_id) for game_id in [None, *game_ids[:-3]]]
    feature_keys += [
        ("device", "device", device) for device in [None, *EDGE_CASE_STRINGS[:4]]
    ]
    vectors = [[random.randint(-64, 64) / 256 for _ in range(8)] for _ in range(9)] + [
        [0.0] * 8
    ]
    weights = [
        {"term": term, column: value, "weight": random.choice([0.0, 0.25])}
        | {"factors": random.choice(vectors)}
        for term, column, value in feature_keys
    ]
    return {
        "user_features": _add_duplicates(random, user_records),
        "game_features": _add_duplicates(random, game_records),
        "interactions": _add_duplicates(random, interactions),
        "fm_weights": weights,
    }
