"""Test helpers that build and read SQLite study files independently of demandlab."""

import json
import sqlite3
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path

_SCHEMA_DDL = """
    CREATE TABLE studies (study_id INTEGER PRIMARY KEY, study_name TEXT);
    CREATE TABLE study_directions (study_id, objective, direction);
    CREATE TABLE study_user_attributes (study_id, key, value_json);
    CREATE TABLE study_system_attributes (study_id, key, value_json);
    CREATE TABLE trials (
        trial_id INTEGER PRIMARY KEY, study_id, number, state, datetime_start, datetime_complete);
    CREATE TABLE trial_values (trial_id, objective, value, value_type);
    CREATE TABLE trial_params (trial_id, param_name, param_value, distribution_json);
    CREATE TABLE trial_intermediate_values (
        trial_id, step, intermediate_value, intermediate_value_type);
    CREATE TABLE trial_user_attributes (trial_id, key, value_json);
    CREATE TABLE trial_system_attributes (trial_id, key, value_json);
"""
_DISTRIBUTIONS = {
    "depth": {
        "name": "IntDistribution",
        "attributes": {"low": 0, "high": 9, "log": False},
    },
    "rate": {
        "name": "FloatDistribution",
        "attributes": {"low": 1e-5, "high": 9.0, "log": True},
    },
    "mode": {
        "name": "CategoricalDistribution",
        "attributes": {"choices": ["all", "é", ""]},
    },
}
_OBJECTIVE_VALUES = [
    (1.5, "FINITE"),
    (None, "INF_POS"),
    (None, "INF_NEG"),
    (-0.25, "FINITE"),
]
_TRIAL_STATES = ["COMPLETE", "COMPLETE", "PRUNED", "FAIL", "RUNNING"]


def build_study_file(*studies: tuple[str, int], then: str = "") -> bytes:
    """Build a study file from (name, trial count) pairs, running the SQL in ``then`` last."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(_SCHEMA_DDL)

        def insert(table: str, *values) -> int:
            placeholders = ", ".join("?" * len(values))
            return conn.execute(
                f"INSERT INTO {table} VALUES ({placeholders})", values
            ).lastrowid

        for study_id, (name, n_trials) in enumerate(studies, start=3):
            insert("studies", study_id, name)
            insert("study_directions", study_id, 1, "MINIMIZE")
            insert("study_directions", study_id, 0, "MAXIMIZE")
            insert("study_user_attributes", study_id, "team", '"blue"')
            for number in range(n_trials):
                timestamps = ("2025-03-09 02:30:00.000001", None)
                trial_id = insert(
                    "trials",
                    None,
                    study_id,
                    number,
                    _TRIAL_STATES[number % 5],
                    *timestamps,
                )
                for objective in [[0, 1], [1], [], [0], [0], [0], [0]][number % 7]:
                    insert(
                        "trial_values",
                        trial_id,
                        objective,
                        *_OBJECTIVE_VALUES[number % 4],
                    )
                for param, distribution in list(_DISTRIBUTIONS.items())[number % 2 :]:
                    insert(
                        "trial_params",
                        trial_id,
                        param,
                        number - 1.0,
                        json.dumps(distribution),
                    )
                for step in range(number % 3):
                    insert("trial_intermediate_values", trial_id, step, None, "NAN")
                insert("trial_user_attributes", trial_id, "note", '"mine"')
                insert("trial_system_attributes", trial_id, "note", "[1, 2]")
        conn.executescript(then)
        return conn.serialize()


def set_wal_flag(content: bytes) -> bytes:
    """Set write-ahead logging (WAL) mode in the SQLite file header."""
    return content[:18] + b"\2\2" + content[20:]


@contextmanager
def opened(content: bytes) -> Iterator[sqlite3.Connection]:
    """Write ``content`` to a temporary file and connect to it as an external client would."""
    with tempfile.TemporaryDirectory() as tmp_dir:
        path = Path(tmp_dir, "study.db")
        path.write_bytes(content)
        with closing(sqlite3.connect(path)) as conn:
            yield conn


def get_file_status(content: bytes | None) -> str:
    """Determine a study file's validation status by attempting a full read."""
    if not content:
        return "unreadable" if content is None else "empty"
    columns_query = (
        "SELECT t.name, c.name FROM sqlite_master t, pragma_table_info(t.name) c"
    )
    with opened(build_study_file()) as reference_conn:
        required_columns = set(reference_conn.execute(columns_query))
    try:
        with opened(content) as conn:
            list(conn.iterdump())
            if len(content) % 512:
                return "corrupt"
            if not required_columns <= set(conn.execute(columns_query)):
                return "wrong_layout"
            return (
                "ok" if conn.execute("SELECT * FROM studies").fetchall() else "no_study"
            )
    except sqlite3.DatabaseError:
        return "corrupt"
