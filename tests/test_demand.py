"""Tests for demand jobs with no SQL equivalent: models, sketches and synthetic data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from demandlab.functions.demand import FEATURES, NUMERIC_FEATURES
from demandlab.plans.demand import diagnostics, models, synthesis
from demandlab.sources.store import Store
from tests.support import assert_mean, assert_quantile, read_pandas, rmse, to_pandas


def read_complete_sales(data_dir):
    sales = read_pandas(data_dir, "daily_sales").drop_duplicates("sale_id")
    return sales.replace([np.inf, -np.inf], np.nan).dropna()


def demand_factor(days, stock_levels):
    seasonality = (
        pd.to_datetime(days)
        .dt.month.map({8: 1.15, 9: 1.15, 11: 1.3, 12: 1.3})
        .fillna(1)
    )
    return seasonality * stock_levels.map({"low": 1.1, "high": 0.95}).fillna(1)


def compute_validation_errors(scored, group_cols):
    """Return validation rows with errors for the model and a per-group training-mean baseline."""
    means = (
        scored[scored.split == "train"]
        .groupby(group_cols)
        .units_sold.mean()
        .rename("usual")
    )
    valid = (
        scored[scored.split == "valid"]
        .dropna(subset="prediction")
        .join(means, on=group_cols)
    )
    return valid.eval("model = prediction - units_sold\nbaseline = usual - units_sold")


def test_category_models_outperform_training_mean_baseline(spark, medium_dir, tmp_path):
    scored = to_pandas(models.fit_category_models(spark, medium_dir, str(tmp_path)))
    assert sorted(scored.sale_id) == sorted(read_complete_sales(medium_dir).sale_id)
    store = Store(spark, str(tmp_path))
    metrics = to_pandas(store.read("metrics")).set_index("category")
    unfitted = set(to_pandas(store.read("unfitted_groups")).category)
    for category, rows in scored.groupby("category"):
        assert (rows.split == "valid").sum() == math.ceil(0.25 * len(rows))
        assert (
            set(np.isfinite(rows.prediction))
            == {len(rows) >= 20}
            == {category not in unfitted}
        )
        if len(rows) >= 500:
            errors = compute_validation_errors(rows, ["category"])
            assert rmse(errors.model) == pytest.approx(metrics.rmse[category])
            assert rmse(errors.model) <= 0.75 * rmse(errors.baseline)


def test_store_models_outperform_series_mean_baseline(spark, medium_dir, tmp_path):
    series_keys = ["store_id", "category"]
    scored = to_pandas(models.fit_store_models(spark, medium_dir, str(tmp_path)))
    has_min_rows = scored.groupby(series_keys).sale_id.transform("size") >= 50
    assert (np.isfinite(scored.prediction) == has_min_rows).all()
    errors = compute_validation_errors(scored, series_keys)
    assert rmse(errors.model) <= 0.75 * rmse(errors.baseline)
    saved_keys = (
        Store(spark, str(tmp_path)).read("models").select(*series_keys).collect()
    )
    assert sorted(saved_keys) == sorted(
        scored[has_min_rows].groupby(series_keys).groups
    )


def test_saved_models_score_post_cutoff_records_with_missing_features(
    spark, medium_dir, caplog
):
    scored = to_pandas(models.apply_demand_models(spark, medium_dir))
    sales = read_pandas(medium_dir, "daily_sales")
    complete = read_complete_sales(medium_dir)
    assert sorted(scored.sale_id) == sorted(
        set(sales[sales.sale_date >= "2025"].sale_id)
    )
    assert "Category without a model" in caplog.text
    for category, rows in scored.groupby("category"):
        y_train = complete[
            (complete.sale_date < "2025") & (complete.category == category)
        ].units_sold
        assert (
            set(rows.has_model)
            == set(np.isfinite(rows.prediction))
            == {len(y_train) >= 20}
        )
        if len(y_train) >= 500:
            eval_rows = rows[rows.sale_id.isin(complete.sale_id)]
            baseline = rmse(y_train.mean() - eval_rows.units_sold)
            assert rmse(eval_rows.prediction - eval_rows.units_sold) <= 0.75 * baseline


def test_learning_curves_decrease_and_flag_best_iteration(spark, medium_dir):
    curves = to_pandas(models.boosting_learning_curve(spark, medium_dir))
    sizes = read_complete_sales(medium_dir).category.value_counts()
    assert set(curves.category) == set(sizes.index[sizes >= 50])
    for category, curve in curves.sort_values("n_trees").groupby("category"):
        assert list(curve.n_trees) == list(range(51))
        assert set(curve.n_train + curve.n_valid) == {sizes[category]}
        assert (np.diff(curve.train_rmse) <= 1e-9).all()
        assert list(curve[curve.is_best].n_trees) == [curve.valid_rmse.argmin()]
        assert (
            sizes[category] < 500
            or curve.valid_rmse.min() <= 0.75 * curve.valid_rmse.iloc[0]
        )


def test_most_correlated_feature_ranks_high_in_importance(spark, medium_dir):
    ranked = to_pandas(models.demand_feature_importance(spark, medium_dir))
    sales = read_complete_sales(medium_dir)
    for category, rows in ranked.sort_values("rank").groupby("category"):
        assert sorted(rows.feature) == sorted(FEATURES) and list(rows["rank"]) == list(
            range(1, 9)
        )
        assert (
            rows.importance.sum() == pytest.approx(1)
            and rows.importance.is_monotonic_decreasing
        )
        group = sales[sales.category == category]
        most_correlated = (
            group[list(NUMERIC_FEATURES)].corrwith(group.units_sold).abs().idxmax()
        )
        top_features = {name.removeprefix("competitor_") for name in rows.feature[:4]}
        assert (
            len(group) < 500
            or most_correlated.removeprefix("competitor_") in top_features
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_calibration_matches_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fits = to_pandas(
        diagnostics.calibrate_category_profiles(spark, data_dir)
    ).set_index("category")
    sales = read_complete_sales(data_dir).merge(
        read_pandas(data_dir, "category_profiles")
    )
    groups = {
        c: g for c, g in sales[sales.units_sold > 0].groupby("category") if len(g) >= 50
    }
    assert set(fits.index) == set(groups)
    for category, rows in groups.items():
        price = rows.price * (1 - rows.discount_pct / 100)
        price_terms = [
            price / rows.price_min,
            (rows.competitor_price - price) / rows.price_min,
        ]
        other_terms = [
            rows.is_weekend,
            rows.is_promo,
            rows.marketing_spend,
            rows.avg_rating - 4,
        ]
        design_matrix = np.column_stack(
            [np.ones(len(rows)), *price_terms, *other_terms]
        )
        label = rows.units_sold / demand_factor(rows.sale_date, rows.stock_level)
        coefs, _, rank, _ = np.linalg.lstsq(design_matrix, label)
        expected = (
            [*coefs, rmse(design_matrix @ coefs - label)] if rank == 7 else [np.nan] * 8
        )
        assert list(fits.loc[category]) == pytest.approx(
            [len(rows), *expected], 1e-8, nan_ok=True
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_quantile_cuts_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cuts = to_pandas(diagnostics.feature_quantile_cuts(spark, data_dir))
    sales = read_pandas(data_dir, "daily_sales").drop_duplicates("sale_id")
    for (category, feature), rows in cuts.groupby(["category", "feature"]):
        values = sales[(sales.category == category) & np.isfinite(sales[feature])][
            feature
        ]
        assert list(rows.cut_number) == list(range(1, 32)) and set(rows.n) == {
            len(values)
        }
        assert rows.cut_value.is_monotonic_increasing
        for row in rows.itertuples():
            assert_quantile(values, row.cut_number / 32, row.cut_value)


def test_synthetic_sales_match_feature_distributions_and_demand_formula(
    spark, medium_dir
):
    profiles = read_pandas(medium_dir, "category_profiles")
    rows = to_pandas(synthesis.synthesize_sales_table(spark, medium_dir)).merge(
        profiles
    )
    n_series = read_pandas(medium_dir, "daily_sales").store_id.nunique() * len(profiles)
    assert set(rows.sale_day.value_counts()) == {n_series}
    days = pd.to_datetime(rows.sale_day)
    assert set(days) == set(pd.date_range(end="2025-12-31", periods=1000))
    assert (rows.is_weekend == (days.dt.weekday >= 5)).all()

    assert_mean(
        (rows.price - rows.price_min) / (rows.price_max - rows.price_min), 0.5, 1 / 12
    )
    assert_mean(rows.competitor_price / rows.price, 1, 0.3**2 / 12)
    assert_mean(rows.avg_rating, 4.25, 1.5**2 / 12)
    assert_mean(rows.discount_pct, 7.25, 61.1875)
    assert_mean(rows.stock_level == "low", 0.15, 0.15 * 0.85)
    assert_mean(rows.is_promo[days.dt.month.isin([8, 9, 11, 12])], 0.4, 0.24)
    assert_mean(rows.marketing_spend[rows.is_promo == 0], 2 / 7, 10 / 392)

    additive = rows.eval("""e = price * (1 - discount_pct / 100)
        share = 1 + (price_sensitivity * e + 0.1 * (competitor_price - e)) / price_min
        extra = is_weekend * weekend_boost + is_promo * promo_boost + 100 * marketing_spend
        total = base_demand * share + extra + 50 * (avg_rating - 4)""").total
    unscaled = (rows.units_sold + 0.5) / demand_factor(rows.sale_day, rows.stock_level)
    noise = ((unscaled - additive) / rows.base_demand)[
        additive > 0.6 * rows.base_demand
    ]
    assert_mean(noise, 0, 0.01)
    assert_mean(noise**2, 0.01, 2e-4)
    assert rows.units_sold.min() == 0


def test_synthetic_rows_are_independent_of_requested_dates_and_categories(
    spark, small_dir
):
    def synthesize(**options):
        return set(
            synthesis.synthesize_sales_table(spark, small_dir, **options).collect()
        )

    subset = synthesize(end=date(2025, 12, 30), n_days=3, categories=["phones"])
    assert subset and subset < synthesize(n_days=5)
    with pytest.raises(ValueError, match="cameras"):
        synthesize(categories=["phones", "cameras"])


def test_perturbations_stay_within_bounds(spark, medium_dir):
    sales = read_pandas(medium_dir, "daily_sales").drop_duplicates("sale_id")
    sales = sales.merge(read_pandas(medium_dir, "category_profiles"))
    rows = to_pandas(synthesis.perturb_market_inputs(spark, medium_dir)).merge(
        sales, validate="1:1"
    )
    assert len(rows) == len(sales)
    assert rows.new_price.between(rows.price_min, rows.price_max).all()
    assert rows.new_rating.between(3.5, 5).all()
    assert (rows.new_competitor_price.notna() == np.isfinite(rows.price)).all()
    assert (rows.noisy_units.notna() == rows.units_sold.notna()).all()
    noise = ((rows.noisy_units - rows.units_sold) / rows.base_demand).dropna()
    assert_mean(noise**2, 0.01, 2e-4)


def test_promotion_rate_is_higher_in_peak_months(spark, medium_dir):
    plan = to_pandas(synthesis.draw_promotion_plan(spark, medium_dir))
    assert sorted(plan.sale_id) == sorted(
        set(read_pandas(medium_dir, "daily_sales").sale_id)
    )
    for rate in (0.15, 0.4):
        assert_mean(
            plan.is_promo[plan.promo_propensity == rate], rate, rate * (1 - rate)
        )
    expected_spend = (plan.base_spend + 0.3 * plan.is_promo).clip(0, 1).round(3)
    assert (plan.marketing_spend == expected_spend).all()
