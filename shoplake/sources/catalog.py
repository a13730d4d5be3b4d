"""Serving tables by name: namespaces, external tables, SQL reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the namespace unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`{where}")
    return name


def _table_type(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
    return rows[0]["data_type"].strip().upper() if rows else "EXTERNAL"


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Bind, or rebind, a table name to existing files without copying them.

    An existing unpartitioned external table first gains the columns that
    only the new files have and is then pointed at the new location, so
    readers by name never see a missing table; its files stay.  If a column
    is gone or has another type, the table is dropped and created again.  A
    partitioned table keeps one location per partition, so it
    is dropped (its files stay) and created again over the new files, and
    its partitions are recovered from the folder names.  A managed table of
    that name is refused, since dropping it would delete its data.
    """
    kind = _table_type(spark, name)
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table; refusing to rebind it")
    if kind is not None and not _is_partitioned(spark, name) and _add_new_columns(spark, name, path, fmt):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return name
    if kind is not None:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    if _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    return name


def _add_new_columns(spark: SparkSession, name: str, path: str, fmt: str) -> bool:
    """Add the columns that only the files have to the table; False if its own columns don't fit the files."""
    files = {f.name: f.dataType.simpleString() for f in spark.read.load(path, format=fmt).schema}
    table = {f.name: f.dataType.simpleString() for f in spark.table(name).schema}
    if any(files.get(column) != kind for column, kind in table.items()):
        return False
    added = ", ".join(f"`{column}` {kind}" for column, kind in files.items() if column not in table)
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
    return True


def register_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Bind, or rebind, a view to a folder of files in one catalog update; partition folders are found on reading."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fmt}.`{path}`")
    return name


def sql_select(spark: SparkSession, sql: str) -> DataFrame:
    """Run a SQL read against the catalog."""
    return spark.sql(sql)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, as a SQL ``LIMIT`` without ``ORDER BY`` gives."""
    return df.limit(n)
