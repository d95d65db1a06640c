"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

SEARCH_SPACE_TYPE = (
    "array<struct<param:string,kind:string,low:double,high:double,"
    "log_scale:boolean,choices:array<string>>>"
)

SCHEMAS: dict[str, dict[str, str]] = {
    "daily_sales": {
        "sale_id": "bigint",
        "store_id": "bigint",
        "sale_date": "timestamp_ntz",
        "category": "string",
        "price": "double",
        "competitor_price": "double",
        "discount_pct": "bigint",
        "is_weekend": "bigint",
        "is_promo": "bigint",
        "marketing_spend": "double",
        "avg_rating": "double",
        "stock_level": "string",
        "units_sold": "bigint",
        "received_at": "timestamp_ntz",
    },
    "category_profiles": {
        "category": "string",
        "base_demand": "double",
        "price_min": "double",
        "price_max": "double",
        "price_sensitivity": "double",
        "promo_boost": "double",
        "weekend_boost": "double",
    },
    "tuning_configs": {
        "job_name": "string",
        "category": "string",
        "n_trials": "string",
        "experiment_name": "string",
        "test_size": "string",
        "search_space": SEARCH_SPACE_TYPE,
    },
    "experiments": {
        "experiment_id": "bigint",
        "experiment_name": "string",
        "created_at": "timestamp_ntz",
    },
    "runs": {
        "run_id": "string",
        "experiment_id": "bigint",
        "parent_run_id": "string",
        "run_name": "string",
        "status": "string",
        "lifecycle_stage": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "params": "map<string,string>",
        "metrics": "map<string,double>",
    },
    "run_artifacts": {
        "run_id": "string",
        "path": "string",
        "uploaded_at": "timestamp_ntz",
        "content": "binary",
    },
    "studies": {
        "study_id": "bigint",
        "source_file": "string",
        "study_name": "string",
        "job_name": "string",
        "directions": "array<string>",
        "attrs": "map<string,string>",
    },
    "trials": {
        "trial_id": "bigint",
        "study_id": "bigint",
        "trial_number": "bigint",
        "state": "string",
        "objective_values": "array<double>",
        "params": "map<string,string>",
        "intermediate": "map<bigint,double>",
        "attrs": "map<string,string>",
        "started_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
    },
    "trial_distributions": {
        "trial_id": "bigint",
        "param": "string",
        "kind": "string",
        "low": "double",
        "high": "double",
        "log_scale": "boolean",
        "step": "double",
        "choices": "array<string>",
    },
    "user_features": {
        "record_id": "bigint",
        "user_id": "bigint",
        "event_time": "timestamp_ntz",
        "segment": "string",
        "market": "string",
        "balance": "double",
    },
    "game_features": {
        "record_id": "bigint",
        "game_id": "bigint",
        "event_time": "timestamp_ntz",
        "title": "string",
        "game_type": "string",
        "price": "double",
        "blurb": "string",
    },
    "interactions": {
        "interaction_id": "bigint",
        "user_id": "bigint",
        "game_id": "bigint",
        "event_time": "timestamp_ntz",
        "device": "string",
        "stake_cents": "bigint",
        "rating": "double",
        "received_at": "timestamp_ntz",
    },
    "fm_weights": {
        "term": "string",
        "user_id": "bigint",
        "game_id": "bigint",
        "device": "string",
        "weight": "double",
        "factors": "array<double>",
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string for Spark readers and pandas function APIs."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected}"
        for name, expected in SCHEMAS[table].items()
        if actual_types.get(name) != expected
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
    return df
