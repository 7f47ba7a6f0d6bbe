"""Named tables and stored views in the session catalog.

Tables are external: registering or re-registering one never moves or deletes
its files. A partitioned table reads no rows until its partitions are
recovered, so :func:`register_parquet_table` always recovers them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _drop_external(spark: SparkSession, name: str) -> None:
    """Forget table ``name`` if it exists; its files stay. A managed table, whose files would go, is refused."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table: registering over it would delete its data")
        spark.sql(f"DROP TABLE {_quote(name)}")


def register_csv_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Register headerless CSV files as table ``name`` with a declared schema, and read it."""
    opts = {"header": "false", "sep": ",", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    opts.update(options or {})
    _drop_external(spark, name)
    spark.catalog.createTable(name, path=path, source="csv", schema=schema, **opts)
    return spark.table(name)


def register_parquet_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register Parquet files as table ``name`` and recover its partitions.

    Partition columns keep their declared types (int, not text), and the
    NULL partition is visible.
    """
    _drop_external(spark, name)
    partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {_quote(name)} ({_ddl(schema)}) USING parquet{partitioned} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Store ``query`` as view ``name``; it is evaluated each time the view is read."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
