"""Tests that incremental loads and streams are consistent across batches, replays and restarts."""

from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from demandlab.cli import discover_jobs
from demandlab.definitions import load_sql_definitions
from demandlab.plans.recommender.encoding import extend_feature_index
from demandlab.sources.schemas import SCHEMAS
from demandlab.sources.store import Store
from demandlab.streaming.studies import stream_study_files
from tests import awkward
from tests.databases import build_study_file
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
)

JOBS = discover_jobs()
SQL_DEFINITIONS = load_sql_definitions()
TABLES = awkward.tables()
STREAM_SOURCE_TABLES = {
    "stream_best_trials": "trials",
    "stream_daily_demand": "daily_sales",
    "stream_game_activity": "interactions",
    "stream_rating_errors": "interactions",
    "stream_user_features": "user_features",
}


def split_randomly(table):
    """Split a table randomly in two, so duplicates and record versions span both halves."""
    rows = Random(0).sample(TABLES[table], len(TABLES[table]))
    return rows[::2], rows[1::2]


def write_batch(data_dir, table, batch_name, rows):
    (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        data_dir / f"{table}.parquet" / f"{batch_name}.parquet",
    )


def make_record(table, record_id):
    """Build a record keyed by `record_id`. All records share the same date."""
    day = datetime(2025, 1, 1)
    record = {column: record_id for column in SCHEMAS[table] if column.endswith("_id")}
    record |= {
        column: day
        for column, dtype in SCHEMAS[table].items()
        if dtype == "timestamp_ntz"
    }
    if table == "run_artifacts":
        content = build_study_file((f"s{record_id}", 1))
        record |= {
            "run_id": str(record_id),
            "path": "study_db/s.db",
            "content": content,
        }
    return record


@pytest.mark.parametrize(
    "name, table",
    [*STREAM_SOURCE_TABLES.items(), ("stream_study_files", "run_artifacts")],
)
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, name, table):
    studies = [{"study_id": study_id} for study_id in range(3100)]
    data_dir = write_tables(tmp_path, studies=studies, fm_weights=[])

    def ingest_and_count_rows(ids):
        write_batch(tmp_path, table, ids.start, [make_record(table, n) for n in ids])
        JOBS[name](spark, data_dir, f"{tmp_path}/out")
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/**/*.parquet")
        )

    initial_count = ingest_and_count_rows(range(3000))
    assert 100 <= ingest_and_count_rows(range(3000, 3100)) - initial_count <= 800


def test_only_newer_valid_uploads_replace_trials(spark, tmp_path):
    def upload(**content_by_run):
        rows = [
            dict(run_id=run_id, path="study_db/s.db", content=content)
            | {"uploaded_at": datetime(2025, 1, int(run_id[1:]))}
            for run_id, content in content_by_run.items()
        ]
        write_batch(tmp_path, "run_artifacts", "".join(content_by_run), rows)
        trials_df = stream_study_files(spark, str(tmp_path), f"{tmp_path}/out")
        return trials_df.groupBy("study_name", "run_id").count()

    (tmp_path / "run_artifacts.parquet").mkdir()
    assert stream_study_files(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    upload(
        a5=build_study_file(("a", 6)),
        b5=build_study_file(("b", 6)),
        c5=build_study_file(("c", 6)),
    )
    # Simulate a corrupt upload by truncating a valid file.
    corrupt_file = build_study_file(("b", 1))[:999]
    no_trials_file = build_study_file(("c", 0))
    counts_df = upload(
        a6=build_study_file(("a", 2)),
        b4=build_study_file(("b", 9)),
        b9=corrupt_file,
        c7=no_trials_file,
    )
    assert_same_rows(counts_df, [("a", "a6", 2), ("b", "b5", 6)])
    rejected_df = Store(spark, f"{tmp_path}/out").read("rejected_files")
    assert_same_rows(rejected_df.select("run_id", "status"), [("b9", "corrupt")])


def test_extending_feature_index_preserves_existing_entries(
    spark, awkward_dir, tmp_path
):
    def extend_index(batch_name, interactions):
        data_dir = write_tables(tmp_path / batch_name, interactions=interactions)
        return extend_feature_index(spark, data_dir, f"{tmp_path}/out")

    interactions = TABLES["interactions"]
    extend_index(
        "early", [row for row in interactions if row["event_time"].year < 2024]
    )
    index_df = extend_index(
        "late", [row for row in interactions if row["event_time"].year >= 2024]
    )
    assert_matches_sql(
        index_df.toArrow(), SQL_DEFINITIONS["extend_feature_index"], awkward_dir
    )

    late_event = {
        "interaction_id": 1,
        "user_id": 77,
        "event_time": datetime(2000, 1, 2),
    }
    new_entry = ("user", 77, datetime(2000, 1, 1).date(), index_df.count())
    assert_same_rows(
        extend_index("straggler", [late_event]), [*index_df.collect(), new_entry]
    )
