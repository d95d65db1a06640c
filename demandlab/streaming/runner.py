"""Write a stream to a store with one transaction per micro-batch.

Jobs accept arbitrarily late records, so none uses a watermark. Unbounded state, such as previously
seen interactions, is kept in store tables rather than executor memory, and each micro-batch appends
only its changes. Spark may replay the last micro-batch after a restart, so every update is
idempotent.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from demandlab.session import create_local_df
from demandlab.sources.store import Store, Transaction


class StreamOptions(NamedTuple):
    """Micro-batch size and trigger options for a streaming job.

    By default, a job processes all available files and stops; rerunning with the same output
    resumes from the checkpoint. With an ``interval`` such as '1 minute', it runs until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = StreamOptions()


def run_stream(
    table: str,
    stream: DataFrame,
    output: str | None,
    update_fn: Callable[[Transaction, DataFrame], None],
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Apply ``update_fn`` to each micro-batch and return ``table`` once the query terminates."""
    spark = stream.sparkSession
    store_dir = Store(spark, output).folder

    def process_batch(batch_df: DataFrame, _: int = 0) -> None:
        with Store(batch_df.sparkSession, store_dir).transaction() as txn:
            update_fn(txn, batch_df)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store_dir}/_streams/{table}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table not in Store(spark, store_dir):
        process_batch(create_local_df(spark, [], stream.schema))
    return Store(spark, store_dir).read(table)
