"""Tables on any Hadoop path: scan, guarded append, guarded overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Files that a finished first write leaves: Spark's own marker, or the first commit of a Delta table.
COMPLETE_MARKS = ("_SUCCESS", "_delta_log/00000000000000000000.json")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, the layout of exported tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the path holds data; a folder with only marker files has none yet."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return any(name == "_delta_log" or name[0] not in "_." for name in names)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition folders directly below ``path``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory() and "=" in s.getPath().getName())


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """The whole current table.  With its ``schema`` named, a table without files yet gives no rows."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.load(path, format=fmt)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Create the table or add rows to it.

    Refuses an append whose column names or types differ from the table's,
    which Parquet alone would accept silently.  The rows are rebalanced first,
    by the partition columns if there are any, so the table and each of its
    folders get a few well-sized files; many tiny ones would make later reads
    put all large files in one task.  Adaptive execution still splits a
    partition value that holds too many rows for one task.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        current = spark.read.load(path, format=fmt).schema
        if _shape(current) != _shape(df.schema):
            raise ValueError(f"schema of rows {_shape(df.schema)} differs from table {path}: {_shape(current)}")
    writer = df.hint("rebalance", *partition_by).write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as file listings report it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toString().rstrip("/")


def reads_path(df: DataFrame, path: str) -> bool:
    """True when the plan of ``df`` reads files below ``path``."""
    spark = df.sparkSession
    target = qualify(spark, path)
    return any(qualify(spark, f).startswith(target + "/") for f in df.inputFiles())


def table_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Replace every row of the table.

    Refuses when ``df`` is computed from the same path: the overwrite would
    delete its own input.
    """
    if reads_path(df, path):
        raise ValueError(f"refusing to overwrite {path} with rows read from it")
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def latest_version(spark: SparkSession, base: str, prefix: str = "v", before: str | None = None) -> str | None:
    """Newest complete version folder below ``base``.

    Version folders are named ``<prefix><sortable id>``; a version is
    complete once its writer left ``_SUCCESS`` or, for Delta, its first
    commit.  With ``before``, only names
    sorting below it count.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(prefix) or (before is not None and name >= before):
            continue
        if not any(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), mark)) for mark in COMPLETE_MARKS):
            continue
        if best is None or name > best[0]:
            best = (name, status.getPath().toString())
    return best[1] if best else None
