"""Streaming aggregation of sales records into daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandlab.functions import parts
from demandlab.functions.dates import truncate_to_date
from demandlab.operators.upserts import append_latest, summed
from demandlab.plans.demand.loading import ARRIVAL_ORDER, DAILY_SALES_KEY
from demandlab.sources.store import Transaction
from demandlab.sources.tables import stream_table
from demandlab.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream

_DAILY_TOTAL_KEY = ("category", "sale_day")


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Maintain daily totals per category from the sales stream.

    Only the latest record for each daily sales key is counted, so totals stay correct with late,
    duplicate and restated records.
    """
    sales = stream_table(spark, data_dir, "daily_sales", pace.files_per_batch)
    return summed(
        run_stream("daily_totals", sales, output, update_daily_totals, pace),
        _DAILY_TOTAL_KEY,
    )


def update_daily_totals(change: Transaction, sales: DataFrame) -> None:
    """Append newer records to ``store_days`` and the resulting deltas to ``daily_totals``.

    A restatement retracts the record it supersedes, no matter how late it arrives.
    """
    records = sales.withColumn("sale_day", truncate_to_date("sale_date")).select(
        *DAILY_SALES_KEY, *ARRIVAL_ORDER, "is_promo", "units_sold"
    )
    day_first_keys = DAILY_SALES_KEY[::-1]
    month_partition = parts.month_partition_key("sale_day")
    inserted, superseded = append_latest(
        change, "store_days", records, day_first_keys, ARRIVAL_ORDER, month_partition
    )
    signed_records = inserted.withColumn("sign", lit(1)).unionByName(
        superseded.withColumn("sign", lit(-1))
    )
    deltas = signed_records.selectExpr(
        *_DAILY_TOTAL_KEY,
        "sign as n_stores",
        "if(units_sold is null, 0, sign) as n_reported",
        "if(is_promo = 1, sign, 0) as n_promo",
        "sign * coalesce(units_sold, 0) as units",
    )
    change.append("daily_totals", summed(deltas, _DAILY_TOTAL_KEY))
