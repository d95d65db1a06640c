"""Tests for jobs that have a reference SQL definition."""

import re

import pytest

from demandlab.cli import discover_jobs
from demandlab.definitions import load_sql_definitions
from tests.support import get_final_plan

JOBS = discover_jobs()
SQL_DEFINITIONS = load_sql_definitions()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    result_df = JOBS["promotion_scenario"](spark, small_dir)
    result_df.collect()
    (scan,) = [
        line for line in get_final_plan(result_df).splitlines() if "daily_sales" in line
    ]
    assert "EqualTo(is_promo,0)" in scan and "LessThan(price,Infinity)" in scan
    assert "received_at" not in scan
