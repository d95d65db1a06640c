"""Tests for decoding and merging study files, checked against SQL queries on each file."""

import json
import re
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import get_json_object

from demandlab.functions.numbers import parse_decimal
from demandlab.plans.studies.consolidation import (
    append_new_studies,
    consolidate_studies,
)
from demandlab.plans.studies.export import export_study_files
from demandlab.plans.studies.files import (
    audit_study_files,
    read_study_params,
    read_study_trials,
)
from demandlab.plans.tracking.artifacts import collect_run_artifacts
from demandlab.sources.store import Store
from demandlab.sources.tables import read_table
from demandlab.streaming.studies import stream_study_files
from tests.databases import opened, get_file_status
from tests.support import as_tuples, assert_same_rows, read_records, write_tables

TRIALS_SQL = """
    SELECT study_name, number,
        (SELECT direction FROM study_directions WHERE study_id = t.study_id AND objective = 0),
        state,
        (SELECT CASE value_type WHEN 'INF_POS' THEN 9e999 WHEN 'INF_NEG' THEN -9e999 ELSE value END
            FROM trial_values WHERE trial_id = t.trial_id AND objective = 0),
        datetime_start, datetime_complete,
        (SELECT count(*) FROM trial_values WHERE trial_id = t.trial_id),
        (SELECT count(*) FROM trial_params WHERE trial_id = t.trial_id),
        (SELECT count(*) FROM trial_intermediate_values WHERE trial_id = t.trial_id),
        (SELECT count(*) FROM trial_user_attributes WHERE trial_id = t.trial_id)
        + (SELECT count(*) FROM trial_system_attributes WHERE trial_id = t.trial_id)
    FROM trials t JOIN studies USING (study_id)"""
PARAMS_SQL = """
    SELECT study_name, number, param_name, param_value, distribution_json
    FROM trial_params JOIN trials USING (trial_id) JOIN studies USING (study_id)"""
DIRECTIONS_SQL = """
    SELECT direction FROM study_directions WHERE study_id = (SELECT min(study_id) FROM studies)
    ORDER BY objective"""


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(data_dir):
    """Return all study files with their keys and validation statuses."""
    artifacts = read_records(data_dir, "run_artifacts")
    study_files = [
        file for file in artifacts if re.fullmatch(r"study_db/[^/]+\.db", file["path"])
    ]
    return [
        f | {"key": (f["run_id"], f["path"]), "status": get_file_status(f["content"])}
        for f in study_files
    ]


@pytest.fixture(scope="module")
def intact(files):
    """Return the valid study files with their contents decoded into rows."""
    valid_files = [file for file in files if file["status"] == "ok"]
    for file in valid_files:
        with opened(file["content"]) as conn:
            names = conn.execute(
                "SELECT study_name FROM studies ORDER BY study_id"
            ).fetchall()
            file |= {"name": names[0][0], "n_studies": len(names)}
            file["trials"], file["params"] = (
                list(conn.execute(q)) for q in (TRIALS_SQL, PARAMS_SQL)
            )
            file["first"] = [
                trial for trial in file["trials"] if trial[0] == file["name"]
            ]
            file["directions"] = ",".join(
                row[0] for row in conn.execute(DIRECTIONS_SQL)
            )
    return valid_files


def get_latest_per_key(files, key, order_by):
    return list({key(file): file for file in sorted(files, key=order_by)}.values())


def test_audit_reports_file_status_and_counts(spark, data_dir, files, intact):
    expected = [
        (*f["key"], f["status"], *[None] * 4) for f in files if f["status"] != "ok"
    ]
    for file in intact:
        counts = len(file["first"]), len(file["trials"]) - len(file["first"])
        expected.append((*file["key"], "ok", file["n_studies"], file["name"], *counts))
    assert_same_rows(audit_study_files(spark, data_dir), expected)


def test_reads_trials_and_records_rejected_files(
    spark, data_dir, files, intact, tmp_path
):
    expected = [
        (
            *file["key"],
            *row[:5],
            *[t and datetime.fromisoformat(t) for t in row[5:7]],
            *row[7:],
        )
        for file in intact
        for row in file["trials"]
    ]
    assert_same_rows(read_study_trials(spark, data_dir, str(tmp_path)), expected)
    rejected = [
        (*file["key"], file["status"]) for file in files if file["status"] != "ok"
    ]
    assert_same_rows(Store(spark, str(tmp_path)).read("rejected_files"), rejected)


def test_reads_params_and_decodes_distributions(spark, data_dir, intact):
    expected = []
    for file in intact:
        for *key, raw_value, distribution_json in file["params"]:
            distribution = json.loads(distribution_json)
            kind = distribution["name"].removesuffix("Distribution").lower()
            attributes = distribution["attributes"]
            choice = dict(enumerate(attributes.get("choices", []))).get(raw_value)
            numeric_value = None if kind == "categorical" else raw_value
            bounds = map(attributes.get, ["low", "high", "log"])
            expected.append((*file["key"], *key, kind, numeric_value, choice, *bounds))
    assert_same_rows(read_study_params(spark, data_dir), expected)


def test_consolidation_is_consistent_for_table_and_directory_sources(
    spark, data_dir, files, intact, tmp_path
):
    configured_names = {
        config["experiment_name"] for config in read_records(data_dir, "tuning_configs")
    }
    experiments = read_records(data_dir, "experiments")
    names_by_id = {row["experiment_id"]: row["experiment_name"] for row in experiments}
    runs = {
        run["run_id"]: {
            "experiment": names_by_id[run["experiment_id"]],
            "start": run["start_time"],
        }
        for run in read_records(data_dir, "runs")
        if run["lifecycle_stage"] == "active"
        and names_by_id.get(run["experiment_id"]) in configured_names
    }
    candidates = [
        file for file in files if file["content"] is not None and file["run_id"] in runs
    ]
    run_files = [file | runs[file["run_id"]] for file in candidates]
    latest_files = get_latest_per_key(
        run_files,
        lambda f: (f["experiment"], f["path"]),
        lambda f: (f["start"], f["key"]),
    )
    name_counts = Counter(
        file["name"] for file in latest_files if file["status"] == "ok"
    )
    expected = [
        (f["name"], f["experiment"], f["run_id"], f["directions"], len(f["first"]))
        + (sum(trial[3] == "COMPLETE" for trial in f["first"]),)
        + tuple(sum(trial[column] for trial in f["first"]) for column in (8, 9))
        for f in latest_files
        if name_counts[f.get("name")] == 1
    ]

    output_dir = f"{tmp_path}/merged"
    artifact_root = f"{tmp_path}/files"
    assert_same_rows(consolidate_studies(spark, data_dir, output_dir), expected)
    initial_store = Store(spark, output_dir)
    assert initial_store.read("name_conflicts").count() == sum(
        n for n in name_counts.values() if n > 1
    )

    collect_run_artifacts(spark, data_dir, destination=artifact_root)
    assert_same_rows(
        consolidate_studies(spark, data_dir, output_dir, artifact_root=artifact_root),
        expected,
    )
    assert_same_rows(
        Store(spark, output_dir).read("trials"), initial_store.read("trials")
    )


def test_consolidation_preserves_trial_fields(spark, awkward_dir, tmp_path):
    consolidate_studies(spark, awkward_dir, str(tmp_path))
    trial = read_table(spark, str(tmp_path), "trials").where("trial_number = 4").first()
    assert trial.params == {"depth": "3", "rate": "3.0", "mode": None}
    assert json.loads(trial.distributions["rate"])["attributes"]["log"]
    assert (trial.objective_values, str(trial.intermediate)) == ([1.5], "{0: nan}")
    assert (trial.attrs, trial.system_attrs) == ({"note": "mine"}, {"note": "[1, 2]"})
    assert (trial.started_at, trial.completed_at) == (
        datetime(2025, 3, 9, 2, 30, 0, 1),
        None,
    )


def test_append_new_studies_is_idempotent(spark, data_dir, intact, tmp_path):
    existing_names = {
        study["study_name"] for study in read_records(data_dir, "studies")
    }
    name_counts = Counter(file["name"] for file in intact)
    selected_files = get_latest_per_key(
        intact,
        lambda f: f["name"],
        lambda f: (len(f["first"]), f["uploaded_at"], f["key"]),
    )
    expected = [
        (
            f["name"],
            "conflict" if f["name"] in existing_names else "added",
            name_counts[f["name"]],
            *f["key"],
        )
        + (len(f["first"]),)
        for f in selected_files
    ]
    for _ in range(2):
        assert_same_rows(append_new_studies(spark, data_dir, str(tmp_path)), expected)

    stored = {}
    for table in ("studies", "trials"):
        archive_df = read_table(spark, data_dir, table)
        rows = as_tuples(
            read_table(spark, str(tmp_path), table).select(*archive_df.columns)
        )
        stored[table] = {row[0]: row for row in rows}
        assert len(stored[table]) == len(rows)
        archive_rows = as_tuples(archive_df)
        assert_same_rows(
            [stored[table].pop(row[0]) for row in archive_rows], archive_rows
        )
    trial_counts = Counter(trial[1] for trial in stored["trials"].values())
    added = [
        (study[2], trial_counts[study_id])
        for study_id, study in stored["studies"].items()
    ]
    assert_same_rows(
        added, [(row[0], row[-1]) for row in expected if row[1] == "added"]
    )
    assert not stored["studies"].keys() & {
        t["study_id"] for t in read_records(data_dir, "trials")
    }


def export_and_merge(spark, data_dir, work_dir):
    export_study_files(spark, data_dir, f"{work_dir}/exported")
    options = {
        "experiments": ["exported-studies"],
        "artifact_root": f"{work_dir}/exported/artifacts",
    }
    consolidate_studies(spark, f"{work_dir}/exported", f"{work_dir}/again", **options)
    return Store(spark, f"{work_dir}/again")


def test_large_study_round_trips_through_export_and_consolidation(spark, tmp_path):
    study = dict(
        study_name="big", job_name='a "job"', directions=["MINIMIZE"], attrs={"k": "v"}
    )
    trials = [
        dict(
            trial_id=n,
            study_id=1,
            trial_number=n,
            params={"x": "3"},
            attrs={"n": str(n)},
        )
        for n in range(50_001)
    ]
    distributions = [
        dict(trial_id=n, param="x", kind="int", low=1.0, high=5.0 - 3 * n)
        for n in (0, 1)
    ]
    tables = {
        "studies": [study | {"study_id": 1}],
        "trials": trials,
        "trial_distributions": distributions,
    }
    store = export_and_merge(spark, write_tables(tmp_path, **tables), tmp_path)
    assert [row.asDict() for row in store.read("studies").select(*study).collect()] == [
        study
    ]
    matching_df = store.read("trials").where(
        "attrs.n = trial_number and params.x = '3'"
    )
    assert matching_df.count() == 50_001
    upper_bound = get_json_object("distributions.x", "$.attributes.high")
    bounds_df = (
        store.read("trials")
        .where("trial_number < 2")
        .select("trial_number", upper_bound)
    )
    assert_same_rows(bounds_df, [(0, "5.0"), (1, "3.0")])


def test_export_preserves_user_and_system_attributes(spark, awkward_dir, tmp_path):
    consolidate_studies(spark, awkward_dir, f"{tmp_path}/merged")
    merged_store = Store(spark, f"{tmp_path}/merged")
    stores = merged_store, export_and_merge(spark, merged_store.folder, tmp_path)
    for table in ("studies", "trials"):
        assert_same_rows(
            *(s.read(table).select("user_attrs", "system_attrs") for s in stores)
        )


def test_stream_keeps_latest_upload_per_study(spark, data_dir, intact):
    latest_files = get_latest_per_key(
        intact, lambda f: f["name"], lambda f: (f["uploaded_at"], f["key"])
    )
    expected = [
        (
            study_name,
            trial_number,
            file["run_id"],
            state,
            None if "inf" in str(value) else value,
        )
        for file in latest_files
        for study_name, trial_number, _, state, value, *_ in file["first"]
    ]
    assert_same_rows(stream_study_files(spark, data_dir), expected)
