"""Input table readers that validate schemas before processing starts."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from demandlab.sources.schemas import SCHEMAS, validate_schema, to_ddl
from demandlab.sources.store import Store


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``data_dir/<table>.parquet``, or the named table if ``data_dir`` is a store.

    This lets one job's output be the next job's input. Plain Parquet needs only Spark's reader.
    """
    try:
        df = spark.read.parquet(get_table_path(data_dir, table))
    except AnalysisException as error:
        if not _is_path_not_found(error) or table not in (
            store := Store(spark, data_dir)
        ):
            raise
        df = store.read(table)
    return validate_schema(df, table)


def read_optional_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    """Read a table, or return None if it does not exist."""
    try:
        return read_table(spark, data_dir, table)
    except AnalysisException as error:
        if not _is_path_not_found(error):
            raise
        return None


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from the same directory."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream using its declared schema.

    The table must exist, and any existing files must match the schema.
    """
    path = get_table_path(data_dir, table)
    try:
        validate_schema(spark.read.parquet(path), table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams reject a single-file path but accept a glob that matches a file or directory.
    return reader.parquet(path.removesuffix("parquet") + "{parquet}")


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def _is_path_not_found(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"
