"""The raw store: objects as they landed, and the files that packed or corrected them.

Objects land in plain files, which nothing changes afterwards.  A job that packs
them, or removes objects, writes the result to new folders, one per UTC write
date, and then enters in the store's record (``sources.record``) that these hold
in place of the files they were made from.  Readers take the files in force, so
they see each object once, before and after such a change.

Files no longer in force stay where they are; ``replaced_files`` lists them for
whoever cleans up the storage.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import STORED_OBJECT_SCHEMA
from .record import CHANGES, Record, read_record, scan_folders
from .tables import table_exists, table_scan


def file_name(uri: str) -> str:
    """A file's path without scheme and host, however Spark spells its address."""
    return unquote(urlparse(uri).path)


def _landed_files(spark: SparkSession, path: str, fmt: str) -> list[str]:
    return table_scan(spark, path, fmt).inputFiles() if table_exists(spark, path) else []


def written_folders(record: Record) -> list[str]:
    """Folders in force that packing or removing wrote."""
    return [f for f in record.folders if f.startswith(CHANGES)]


def object_files(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """The files in force."""
    record = read_record(spark, path)
    landed = [f for f in _landed_files(spark, path, fmt) if file_name(f) not in record.sources]
    return landed + scan_folders(spark, path, written_folders(record), STORED_OBJECT_SCHEMA, fmt).inputFiles()


def replaced_files(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Landed files that are still there although others hold in their place."""
    record = read_record(spark, path)
    return [f for f in _landed_files(spark, path, fmt) if file_name(f) in record.sources]


def read_objects(spark: SparkSession, path: str, files: Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Objects of some of the store's files, each with its UTC write date and its ``file``."""
    files, parts = list(files), []
    written = [unquote(f) for f in files if f"/{CHANGES}/" in f]
    landed = [unquote(f) for f in files if f"/{CHANGES}/" not in f]
    if landed:
        reader = spark.read.schema(table_scan(spark, path, fmt).schema).option("basePath", path)
        parts.append(reader.load(landed, format=fmt))
    if written or not landed:
        reader = spark.read.schema(STORED_OBJECT_SCHEMA).option("basePath", f"{path.rstrip('/')}/{CHANGES}")
        parts.append(reader.load(written, format=fmt) if written else spark.createDataFrame([], STORED_OBJECT_SCHEMA))

    def stored(rows: DataFrame) -> DataFrame:
        missing = {"written_date": F.to_date("written_at"), "request_id": F.lit(None).cast("string")}
        return rows.select(*[F.col(c) if c in rows.columns else missing[c].alias(c) for c in STORED_OBJECT_SCHEMA.names],
                           (F.col("_metadata.file_path") if files else F.lit(None).cast("string")).alias("file"))

    return reduce(DataFrame.unionByName, map(stored, parts))


def current_objects(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All objects in force."""
    if not read_record(spark, path).number:
        return table_scan(spark, path, fmt)
    return read_objects(spark, path, object_files(spark, path, fmt), fmt).drop("file")
