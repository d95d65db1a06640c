"""Parquet store for job output, with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, so an interrupted job would
leave nothing to read. Instead, every write goes to a new directory, and a small versioned manifest
of the current directories is committed last. Files are never deleted. A store supports only one
writer at a time.

Tables can be partitioned, for example by month, so that an update rewrites only the affected
partitions.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, nullif
from pyspark.sql.types import StructType

from demandlab.operators.joins import lookup_join
from demandlab.session import create_local_df, new_scratch_path
from demandlab.sources import files

FOLDERS_PER_TIER = 16
_PARTITION_COLUMN = "table_part"
_UNPARTITIONED = ""


class Store:
    """A snapshot of the tables in a directory at the latest committed version."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Open the store in ``folder``, or create one in the session's shared directory."""
        self.spark = spark
        self.folder = (
            files.qualify_path(spark, folder)
            if folder
            else new_scratch_path(spark, "output")
        )
        self._version, self._tables = self._load()

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def read(self, table: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if table not in self:
            raise KeyError(f"{self.folder} has no table {table!r}")
        partition_paths = self._tables[table]["parts"]
        partition_names = partition_paths if partitions is None else partitions
        paths = [
            path for name in partition_names for path in partition_paths.get(name, [])
        ]
        return self._scan(paths, self._schema(table))

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them as one version if the block exits without an error."""
        txn = Transaction(self.spark, self.folder)
        yield txn
        txn.publish()
        self._version, self._tables = self._load()

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], schema)
        full_paths = [
            path if ":/" in path else f"{self.folder}/{path}" for path in paths
        ]
        return self.spark.read.schema(schema).parquet(*full_paths)

    def _load(self) -> tuple[int, dict]:
        manifests = [
            n for n in files.list_dir(f"{self.folder}/_versions") if n.endswith(".json")
        ]
        if not manifests:
            return 0, {}
        content = files.read_bytes(
            *files.locate(f"{self.folder}/_versions/{manifests[-1]}")
        )
        return int(manifests[-1].removesuffix(".json")), json.loads(content)


class Transaction(Store):
    """A store snapshot with uncommitted writes that other readers cannot see.

    Each write returns the written rows, read back from storage. ``partition_expr`` is a
    low-cardinality expression, such as those in :mod:`demandlab.functions.parts`.
    """

    def replace(
        self, table: str, df: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``."""
        self._tables.pop(table, None)
        return self.append(table, df, partition_expr)

    def append(
        self, table: str, df: DataFrame, partition_expr: Column | None = None
    ) -> DataFrame:
        """Append ``df`` to a table."""
        path = self._new_path(table, tier=0)
        if partition_expr is None:
            df.write.parquet(f"{self.folder}/{path}")
            written_paths = {_UNPARTITIONED: path}
        else:
            # Rebalancing avoids small files while still splitting large partitions.
            rebalanced_df = df.withColumn(
                _PARTITION_COLUMN, _encode_partition_value(partition_expr)
            ).hint("rebalance", _PARTITION_COLUMN)
            rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.folder}/{path}"
            )
            written_paths = {
                unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): f"{path}/{name}"
                for name in files.list_dir(f"{self.folder}/{path}")
                if name.startswith(f"{_PARTITION_COLUMN}=")
            }
        schema = df.schema.toNullable()
        self._register(table, schema, written_paths.items())
        for name in written_paths:
            self._compact(table, self._tables[table]["parts"][name])
        return self._scan(list(written_paths.values()), schema)

    def append_new(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> DataFrame:
        """Append rows whose keys are not already in the table. Keys must be unique in ``df``."""
        if table in self:
            existing_df = self.matching(table, df, keys, partition_expr)
            df = df.join(existing_df.select(*keys), list(keys), "left_anti").select(
                *df.columns
            )
        return self.append(table, df, partition_expr)

    def matching(
        self,
        table: str,
        lookup_df: DataFrame,
        keys: Sequence[str],
        partition_expr: Column | None = None,
    ) -> DataFrame:
        """Read the stored rows whose keys appear in ``lookup_df``.

        Only partitions present in ``lookup_df`` are scanned, and a range filter on the first key
        enables data skipping through Parquet statistics. A small set of lookup keys is broadcast
        to avoid shuffling the stored rows.
        """
        partition_value = (
            lit(_UNPARTITIONED)
            if partition_expr is None
            else _encode_partition_value(partition_expr)
        )
        partitions, min_key, max_key = lookup_df.agg(
            collect_set(partition_value), F.min(keys[0]), F.max(keys[0])
        ).first()
        candidates_df = self.read(table, partitions).where(
            col(keys[0]).between(min_key, max_key)
        )
        return lookup_join(
            candidates_df, lookup_df.select(*keys).distinct(), keys, "left_semi"
        )

    def take_out(
        self, table: str, lookup_df: DataFrame, partition_expr: Column | None
    ) -> DataFrame | None:
        """Detach the partitions present in ``lookup_df`` so they can be updated and re-appended.

        Returns their rows, or None if the table does not exist yet.
        """
        if table not in self:
            return None
        affected_partitions = self._parts_of(lookup_df, partition_expr)
        existing_df = self.read(table, affected_partitions)
        for name in affected_partitions:
            self._tables[table]["parts"].pop(name, None)
        return existing_df

    def link(self, table: str, source_df: DataFrame) -> None:
        """Register the files of a plain Parquet scan in a table without copying or changing them."""
        self._register(
            table,
            source_df.schema,
            [(_UNPARTITIONED, unquote(uri)) for uri in source_df.inputFiles()],
        )

    def publish(self) -> None:
        """Commit all staged writes atomically."""
        if self._load()[0] != self._version:
            raise RuntimeError(
                f"Another job changed {self.folder}; nothing was published"
            )
        filesystem, versions_dir = files.locate(f"{self.folder}/_versions")
        base_path = f"{versions_dir}/{self._version + 1:012d}"
        content = json.dumps(self._tables).encode()
        files.write_atomically(
            filesystem, f"{base_path}.json", content, staged=f"{base_path}.staged"
        )

    def _new_path(self, table: str, tier: int) -> str:
        return f"{table}/tier{tier}-{self._version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _compact(self, table: str, paths: list[str]) -> None:
        """Compact each full tier into one next-tier directory to limit small files from streaming."""
        tier = 0
        while (
            sum(path.startswith(f"{table}/tier{tier}-") for path in paths)
            >= FOLDERS_PER_TIER
        ):
            tier += 1
            compacted_path = self._new_path(table, tier)
            df = self._scan(paths[-FOLDERS_PER_TIER:], self._schema(table))
            df.hint("rebalance").write.parquet(f"{self.folder}/{compacted_path}")
            paths[-FOLDERS_PER_TIER:] = [compacted_path]

    def _register(
        self, table: str, schema: StructType, paths: Iterable[tuple[str, str]]
    ) -> None:
        """Register paths by partition. New columns extend the schema and are null in older files."""
        entry = self._tables.setdefault(
            table, {"schema": schema.jsonValue(), "parts": {}}
        )
        existing_cols = self._schema(table).names
        entry["schema"]["fields"] += [
            f.jsonValue() for f in schema if f.name not in existing_cols
        ]
        for name, path in paths:
            entry["parts"].setdefault(name, []).append(path)

    @staticmethod
    def _parts_of(df: DataFrame, partition_expr: Column | None) -> list[str]:
        if partition_expr is None:
            return [_UNPARTITIONED]
        return [
            row[0]
            for row in df.select(_encode_partition_value(partition_expr))
            .distinct()
            .collect()
        ]


def _encode_partition_value(partition_expr: Column) -> Column:
    """Cast to string, mapping null and empty values to 'none' to avoid Spark's default partition."""
    return coalesce(nullif(partition_expr.cast("string"), lit("")), lit("none"))
