"""Tests for hyperparameter tuning: results, run tracking, restarts and failures."""

import json
import math

import pytest
from demandlab.plans.recommender.training import tune_recommender
from demandlab.session import create_local_df
from demandlab.sources.schemas import SEARCH_SPACE_TYPE
from demandlab.sources.store import Store
from demandlab.sources.tables import read_table
from tests.support import read_records, rmse, to_pandas, write_tables


def copy_tuning_configs(target_dir, data_dir):
    return write_tables(
        target_dir, tuning_configs=read_records(data_dir, "tuning_configs")
    )


def test_tune_recommender_keeps_best_model(spark, medium_dir, tmp_path):
    trials = to_pandas(tune_recommender(spark, medium_dir, str(tmp_path)))
    trials = trials.sort_values("trial_number")
    assert list(trials.trial_number) == list(range(12))
    assert not trials.duplicated(["n_factors", "learning_rate", "penalty"]).any()
    (best,) = trials[trials.is_best].itertuples()
    assert best.rmse == trials.rmse.min() <= 0.75 * best.baseline_rmse
    store = Store(spark, str(tmp_path))
    held_out = to_pandas(store.read("predictions"))
    assert (
        len(held_out) == best.n_valid == math.ceil(0.25 * (best.n_train + best.n_valid))
    )
    assert rmse(held_out.prediction - held_out.rating) == pytest.approx(best.rmse)
    assert store.read("runs").where("parent_run_id is not null").count() == 12


def make_toy_studies(spark, n_studies, n_trials):
    search_space = [("x", "float", 0.0, 1.0, False, None)]
    rows = [
        (i, f"s{i}", "job", "toy", n_trials, search_space, {}, {})
        for i in range(n_studies)
    ]
    schema = f"""study_id long, study_name string, job_name string, experiment_name string,
        n_trials long, search_space {SEARCH_SPACE_TYPE}, job_params map<string,string>,
        attrs map<string,string>"""
    return create_local_df(spark, rows, schema)
