"""Train, save, apply and inspect boosted-tree demand models per category or per store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from demandlab.functions import parts
from demandlab.functions.demand import FEATURES, LABEL
from demandlab.functions.metrics import regression_metrics
from demandlab.operators.boosting import TrainingSet, TreeSettings, predict
from demandlab.operators.splits import holdout_split, is_train
from demandlab.plans.demand.records import select_complete_sales, deduplicate_sales
from demandlab.plans.demand.training import as_model_rows, stock_codes
from demandlab.reporting import log_problem_counts
from demandlab.session import checkpoint
from demandlab.sources.store import Store, Transaction
from demandlab.sources.tables import read_table

CATEGORY_SETTINGS = TreeSettings(n_trees=50, max_depth=4, learning_rate=0.2, min_leaf=5)
STORE_SETTINGS = TreeSettings(n_trees=50, max_depth=3, learning_rate=0.15, min_leaf=5)
_CATEGORY_KEY = ("category",)
_SERIES_KEY = ("store_id", "category")


def fit_category_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    settings: TreeSettings = CATEGORY_SETTINGS,
    test_size: float = 0.25,
    min_rows: int = 20,
) -> DataFrame:
    """Fit one boosted-tree model per category and score all of its complete records.

    Pooling all stores maximizes each model's training data; categories may be of any size.
    """
    sales = select_complete_sales(read_table(spark, data_dir, "daily_sales"))
    return fit_and_validate(
        sales, _CATEGORY_KEY, Store(spark, output), settings, test_size, min_rows
    )


def fit_store_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    settings: TreeSettings = STORE_SETTINGS,
    test_size: float = 0.25,
    min_rows: int = 50,
) -> DataFrame:
    """Fit one small model per store and category and score its complete records.

    Per-store models capture local patterns that the pooled category model averages out.
    """
    sales = select_complete_sales(
        read_table(spark, data_dir, "daily_sales"), "store_id"
    )
    return fit_and_validate(
        sales, _SERIES_KEY, Store(spark, output), settings, test_size, min_rows
    )


def fit_and_validate(
    sales: DataFrame,
    group_cols: Sequence[str],
    store: Store,
    settings: TreeSettings,
    test_size: float,
    min_rows: int,
) -> DataFrame:
    """Fit a model on each group's training split and score all of the group's records.

    Expects deduplicated, complete records. Saves ``models`` with their settings, ``stock_codes``,
    ``predictions``, validation ``metrics`` and ``unfitted_groups``. Unfitted groups have fewer
    than ``min_rows`` rows and get null predictions.
    """
    encoded, codes = _split_and_encode(sales, group_cols, test_size, settings.seed)
    training_set = TrainingSet(encoded, group_cols, "sale_id", LABEL, is_train())
    with store.transaction() as txn:
        models = _save_models(txn, training_set.fit_each(settings, min_rows), codes)
        predictions = txn.replace(
            "predictions", predict(encoded, models, group_cols, "sale_id")
        )
        holdout = predictions.where(~is_train() & col("prediction").isNotNull())
        metrics = holdout.groupBy(*group_cols).agg(
            *regression_metrics(LABEL, "prediction")
        )
        txn.replace("metrics", metrics)
        undersized_groups = training_set.sizes.join(
            models, list(group_cols), "left_anti"
        )
        unfitted = txn.replace("unfitted_groups", undersized_groups)
    log_problem_counts(unfitted, "Too few rows for a model", group_cols)
    return predictions


def apply_demand_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    cutoff: date = date(2025, 1, 1),
    settings: TreeSettings = CATEGORY_SETTINGS,
    min_rows: int = 20,
) -> DataFrame:
    """Fit category models on records before the cutoff, then score records on or after it.

    This mirrors production inference, so unlabeled records and records with missing features
    are scored too.

    Saves ``models`` and ``stock_codes``, reloads them for scoring, and saves ``predictions``.
    """
    sales = read_table(spark, data_dir, "daily_sales")
    store = Store(spark, output)
    is_before_cutoff = col("sale_date") < lit(cutoff)
    training_set, codes = _build_full_training_set(
        select_complete_sales(sales.where(is_before_cutoff))
    )
    with store.transaction() as txn:
        _save_models(txn, training_set.fit_each(settings, min_rows), codes)

    inference_sales = deduplicate_sales(
        sales.where(~is_before_cutoff), "category", *FEATURES, LABEL
    )
    has_model = col("prediction").isNotNull().alias("has_model")
    scored = score_sales(inference_sales, store).select(
        "sale_id", "category", LABEL, has_model, "prediction"
    )
    with store.transaction() as txn:
        predictions = txn.replace("predictions", scored)
    log_problem_counts(
        predictions.where(~col("has_model")), "Category without a model", _CATEGORY_KEY
    )
    return predictions


def score_sales(sales: DataFrame, store: Store) -> DataFrame:
    """Add ``prediction`` using the models saved in ``store``; null for groups without a model.

    Missing features and unknown stock levels are imputed with the training median.
    """
    codes = store.read("stock_codes")
    group_cols = codes.drop("stock_level", "stock_code").columns
    return predict(
        as_model_rows(sales, codes), store.read("models"), group_cols, "sale_id"
    )


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = CATEGORY_SETTINGS,
    test_size: float = 0.25,
    min_rows: int = 50,
) -> DataFrame:
    """Return the training and validation RMSE per boosting iteration for each category's model.

    ``is_best`` marks the number of trees with the lowest validation RMSE.
    """
    sales = select_complete_sales(read_table(spark, data_dir, "daily_sales"))
    encoded, _ = _split_and_encode(sales, _CATEGORY_KEY, test_size, settings.seed)
    models = TrainingSet(encoded, _CATEGORY_KEY, "sale_id", LABEL, is_train()).fit_each(
        settings, min_rows
    )
    best_iteration = array_position("valid_rmse", array_min("valid_rmse")) - 1
    points = posexplode(arrays_zip("train_rmse", "valid_rmse")).alias(
        "n_trees", "point"
    )
    return models.select(
        "category", "n_train", "n_rows", best_iteration.alias("best"), points
    ).select(
        "category",
        "n_trees",
        "n_train",
        (col("n_rows") - col("n_train")).alias("n_valid"),
        "point.*",
        (col("n_trees") == col("best")).alias("is_best"),
    )


def demand_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TreeSettings = CATEGORY_SETTINGS,
    min_rows: int = 50,
) -> DataFrame:
    """Rank features by gain-based importance for each category's model.

    A feature's ``importance`` is its share of the squared error reduction across all splits.
    """
    training_set, _ = _build_full_training_set(
        select_complete_sales(read_table(spark, data_dir, "daily_sales"))
    )
    total_gain = aggregate("gains", lit(0.0), lambda acc, gain: acc + gain)

    def build_importance_entry(gain: Column, feature: Column) -> Column:
        importance = coalesce(try_divide(gain, total_gain), lit(0.0))
        return struct(
            -importance, feature.alias("feature"), importance.alias("importance")
        )

    ranking = sort_array(zip_with("gains", lit(list(FEATURES)), build_importance_entry))
    return (
        training_set.fit_each(settings, min_rows)
        .select("category", "n_rows", posexplode(ranking).alias("i", "entry"))
        .selectExpr(
            "category",
            "entry.feature",
            "n_rows as n",
            "entry.importance",
            "i + 1 as rank",
        )
    )


def _split_and_encode(
    sales: DataFrame, group_cols: Sequence[str], test_size: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    split = holdout_split(sales, "sale_id", group_cols, test_size, seed).drop(
        "n_rows", "n_valid"
    )
    codes = stock_codes(split, group_cols)
    return as_model_rows(split, codes), codes


def _build_full_training_set(sales: DataFrame) -> tuple[TrainingSet, DataFrame]:
    sales = checkpoint(sales)
    codes = stock_codes(sales, _CATEGORY_KEY)
    return (
        TrainingSet(as_model_rows(sales, codes), _CATEGORY_KEY, "sale_id", LABEL),
        codes,
    )


def _save_models(txn: Transaction, models: DataFrame, codes: DataFrame) -> DataFrame:
    txn.replace("stock_codes", codes)
    return txn.replace("models", models, parts.name_partition_key("category"))
