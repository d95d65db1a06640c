"""Training and tuning factorization machines on rated interactions.

Models are saved to the ``model`` table along with their feature encoding, so
``Machine.from_terms(store.read("model"))`` can score interactions joined with their attributes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp, lit, when

from demandlab.functions.dates import current_utc_literal, current_utc_datetime
from demandlab.functions.metrics import regression_metrics
from demandlab.functions.text import named_map
from demandlab.operators.factorization import Machine, MachineSettings, MachineTrainer
from demandlab.operators.splits import holdout_split, is_train
from demandlab.plans.recommender.records import (
    FEATURE_TABLES,
    NUMERIC_ATTRIBUTES,
    is_liked,
    select_rated_examples,
    join_attributes,
)
from demandlab.plans.studies.search import (
    SCORES_SCHEMA,
    TRIAL_KEY,
    Evaluation,
    Search,
    rows_digest,
    trial_run_id,
    with_identity,
)
from demandlab.plans.tracking.run_log import as_runs, log_models, log_runs, run_id_of
from demandlab.session import create_local_df
from demandlab.sources.schemas import SEARCH_SPACE_TYPE
from demandlab.sources.store import Store, Transaction
from demandlab.sources.tables import read_tables

CORE_FIELDS = ("user_id", "game_id", "device", "segment", "game_type")
ALL_FIELDS = (*CORE_FIELDS, "market", *NUMERIC_ATTRIBUTES)
RATING_SETTINGS = MachineSettings()
SEARCH_SPACE = (
    ("n_factors", "int", 2.0, 12.0, False, None),
    ("learning_rate", "float", 0.3, 1.0, True, None),
    ("penalty", "float", 1.0, 16.0, True, None),
)
_RATING_METRICS = ("mse", "rmse", "mae", "r2")


def train_recommender(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    settings: MachineSettings = RATING_SETTINGS,
    test_size: float = 0.25,
    seed: int = 42,
    experiment_name: str = "games-ranking",
) -> DataFrame:
    """Train a rating model end to end: join attributes, split, fit, save and evaluate.

    The ``predictions`` come from the saved model. Settings and validation metrics are logged as
    a run.
    """
    start_time = current_utc_literal()
    tables = read_tables(spark, data_dir, *FEATURE_TABLES)
    examples = split_examples(*tables, ALL_FIELDS, test_size, seed)
    with Store(spark, output).transaction() as txn:
        model = fit_and_save(txn, examples, ALL_FIELDS, settings, seed)
        predictions = txn.replace("predictions", _predict_ratings(model, examples))
        metrics = predictions.where(~is_train()).agg(
            *regression_metrics("rating", "prediction")
        )
        params = {**settings._asdict(), "test_size": test_size, "seed": seed}
        run = as_runs(
            metrics.withColumn("experiment_name", lit(experiment_name)),
            run_id=run_id_of("training", "experiment_name", start_time),
            run_name=lit("train-recommender"),
            status=lit("FINISHED"),
            start_time=start_time,
            end_time=current_utc_literal(),
            params=named_map(
                **{name: lit(str(value)) for name, value in params.items()}
            ),
            metrics=named_map(**{name: col(name) for name in _RATING_METRICS}),
        )
        log_runs(txn, run)
    return predictions


def train_like_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    settings: MachineSettings = RATING_SETTINGS,
    test_size: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Train and save a classifier that predicts the probability that a user likes a game.

    Unlike a predicted rating, a probability can be compared with a threshold or weighed against a
    cost.
    """
    settings = settings._replace(logistic=True)
    tables = read_tables(spark, data_dir, *FEATURE_TABLES)
    examples = split_examples(*tables, CORE_FIELDS, test_size, seed)
    examples = examples.withColumn("label", is_liked().cast("int"))
    with Store(spark, output).transaction() as txn:
        model = fit_and_save(txn, examples, CORE_FIELDS, settings, seed)
    probability = 1 / (1 + exp(-col("score")))
    return model.score(examples).select(
        "interaction_id",
        col("label").alias("liked"),
        "split",
        probability.alias("probability"),
    )


def tune_recommender(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    n_trials: int = 12,
    test_size: float = 0.25,
    experiment_name: str = "games-ranking",
    seed: int = 42,
) -> DataFrame:
    """Tune the rating model's hyperparameters in one study and return one row per trial.

    Trials in a batch share their passes over the data. The best ``model`` and its held-out
    ``predictions`` are saved alongside what :class:`Search` records. A restarted job resumes the
    study, or starts a new one if the examples have changed.
    """
    if n_trials < 1:
        raise ValueError(f"n_trials must be positive, not {n_trials}")
    tables = read_tables(spark, data_dir, *FEATURE_TABLES)
    examples = split_examples(*tables, CORE_FIELDS, test_size, seed)
    trainer = _build_trainer(examples, CORE_FIELDS)
    (digest,) = examples.agg(
        rows_digest("interaction_id", *CORE_FIELDS, "label")
    ).first()
    identity_columns = map(lit, (test_size, seed, digest))
    study_config = _build_study(spark, experiment_name, n_trials, test_size)
    study = with_identity(study_config, ["experiment_name"], *identity_columns)
    store = Store(spark, output)
    search = Search(
        store,
        study,
        lambda proposals: _evaluate_proposals(trainer, proposals, seed),
        seed,
    )
    results = search.run()
    with store.transaction() as txn:
        search.record(txn, results)
        terms = txn.replace("model", search.best_models(results).drop(*TRIAL_KEY))
        model = Machine.from_terms(terms).apart_from("user_id")
        scored = _predict_ratings(model, examples.where(~is_train()))
        renames = {"interaction_id": "key", "rating": "label"}
        predictions = txn.replace("predictions", scored).withColumnsRenamed(renames)
        for (run_id,) in results.where("is_best").select(trial_run_id()).collect():
            run_key = {"run_id": lit(run_id)}
            log_models(
                txn, terms.withColumns(run_key), predictions.withColumns(run_key)
            )

    mean = when(~is_train(), lit(trainer.train_mean).cast("double"))
    n_train = count_if(is_train()).alias("n_train")
    baseline = examples.agg(n_train, *regression_metrics("rating", mean)).first()
    return results.select(
        "trial_number",
        lit(baseline.n_train).cast("bigint").alias("n_train"),
        lit(baseline.n).cast("bigint").alias("n_valid"),
        col("params.n_factors").cast("int").alias("n_factors"),
        col("params.learning_rate").cast("double").alias("learning_rate"),
        col("params.penalty").cast("double").alias("penalty"),
        "rmse",
        lit(baseline.rmse).cast("double").alias("baseline_rmse"),
        "is_best",
    )


def split_examples(
    interactions: DataFrame,
    users: DataFrame,
    games: DataFrame,
    fields: Sequence[str],
    test_size: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Build a holdout split of rating-labeled examples with the attributes in ``fields``."""
    examples = join_attributes(
        select_rated_examples(interactions), users, games, fields
    )
    split = holdout_split(examples, "interaction_id", test_size=test_size, seed=seed)
    labeled = split.withColumns({"label": col("rating"), "is_train": is_train()})
    return labeled.drop("n_rows", "n_valid")


def fit_and_save(
    txn: Transaction,
    examples: DataFrame,
    fields: Sequence[str],
    settings: MachineSettings,
    seed: int = 42,
) -> Machine:
    """Fit ``label`` on the rows marked ``is_train``, then save and reload the ``model``."""
    trainer = _build_trainer(examples, fields)
    (fit,) = trainer.fit([settings], seed)
    if fit.has_diverged:
        raise ArithmeticError(
            f"Training diverged; try a lower learning rate: {settings}"
        )
    return Machine.from_terms(txn.replace("model", trainer.terms(fit)))


def _build_trainer(examples: DataFrame, fields: Sequence[str]) -> MachineTrainer:
    categorical = [name for name in fields if name not in NUMERIC_ATTRIBUTES]
    numeric = [name for name in fields if name in NUMERIC_ATTRIBUTES]
    return MachineTrainer(examples, "interaction_id", categorical, numeric)


def _predict_ratings(model: Machine, examples: DataFrame) -> DataFrame:
    return model.score(examples).selectExpr(
        "interaction_id", "user_id", "game_id", "rating", "split", "score as prediction"
    )


def _evaluate_proposals(
    trainer: MachineTrainer, proposals: DataFrame, seed: int
) -> Evaluation:
    trials = sorted(proposals.select(*TRIAL_KEY, "params").collect())
    start_time = current_utc_datetime()
    fits = trainer.fit([_settings_from_params(trial.params) for trial in trials], seed)
    rmses = trainer.validation_rmse(fits)
    scores = [
        (*trial[:2], rmse, None, start_time, current_utc_datetime())
        for trial, rmse in zip(trials, rmses)
    ]
    best_index = min(
        range(len(fits)), key=lambda index: (rmses[index] is None, rmses[index] or 0)
    )
    best_trial_key = {
        name: lit(trials[best_index][name]).cast("bigint") for name in TRIAL_KEY
    }
    return Evaluation(
        create_local_df(proposals.sparkSession, scores, SCORES_SCHEMA),
        trainer.terms(fits[best_index]).withColumns(best_trial_key),
    )


def _settings_from_params(params: dict[str, str]) -> MachineSettings:
    return MachineSettings(
        n_factors=int(params["n_factors"]),
        learning_rate=float(params["learning_rate"]),
        penalty=float(params["penalty"]),
    )


def _build_study(
    spark: SparkSession, experiment_name: str, n_trials: int, test_size: float
) -> DataFrame:
    job_params = {"n_trials": str(n_trials), "test_size": str(test_size)}
    study = create_local_df(
        spark,
        [(experiment_name, experiment_name, n_trials, job_params, SEARCH_SPACE)],
        "job_name string, experiment_name string, n_trials bigint,"
        f" job_params map<string,string>, search_space {SEARCH_SPACE_TYPE}",
    )
    return study.withColumn("attrs", col("job_params"))
