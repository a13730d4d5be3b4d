"""Upkeep of stored events: packing raw objects, erasing users, replaying quarantined rows.

Each job writes what changes and leaves the rest alone, puts it in force in one
step per layer, and can be run again after a stop: it finds what is left to do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators.clean import replace_raw_column, require_event_time, require_user, run_stamp, stamp_processing_time, with_event_time
from ..operators.quality import repaired_rows
from ..operators.summary import changed_counts
from ..schema import EVENT_KEY, SILVER_COLUMNS, STORED_OBJECT_SCHEMA
from ..session import configure, durable
from ..sources.bronze import events_without, read_bronze, users_named
from ..sources.raw import current_objects, file_name, object_files, read_objects, written_folders
from ..sources.record import CHANGES, ReplacedMeanwhile, commit, read_record, scan_folders, write_folder
from ..sources.tables import latest_version, subfolders, table_scan
from .layers import (Layers, append_new_events, append_run, current_silver, rebuild_from_bronze, replace_table, rewrite_silver,
                     silver_to_gold)


def _rewrite_objects(spark: SparkSession, layers: Layers, files: Iterable[str],
                     change: Callable[[DataFrame], DataFrame] = lambda objects: objects) -> None:
    """Put what ``change`` makes of some raw files' objects in force in place of the files.

    Objects that silver has read are kept apart from new ones, and their new
    files count as read, so no later run cleans them again.
    """
    files = list(files)
    if not files:
        return
    store, cleaned = read_record(spark, layers.raw), read_record(spark, layers.silver).sources
    written = []
    for read in (True, False):
        if part := [f for f in files if (file_name(f) in cleaned) == read]:
            objects = change(read_objects(spark, layers.raw, part, layers.fmt)).select(*STORED_OBJECT_SCHEMA.names)
            folders = [f"{folder}/{day}" for folder in write_folder(objects, layers.raw, layers.fmt, ("written_date",))
                       for day in subfolders(spark, f"{layers.raw.rstrip('/')}/{folder}")]
            if read and folders:
                new = scan_folders(spark, layers.raw, folders, STORED_OBJECT_SCHEMA, layers.fmt).inputFiles()
                commit(spark, layers.silver, sources=map(file_name, new))
            written += folders
    replaced = [folder for folder in written_folders(store) if any(f"/{folder}/" in unquoted for unquoted in map(file_name, files))]
    landed = [file_name(f) for f in files if f"/{CHANGES}/" not in f]
    if not commit(spark, layers.raw, written, replaced, landed, seen=store):
        raise ReplacedMeanwhile(f"{layers.raw}: packed or changed by another run")


def pack_raw_objects(spark: SparkSession, layers: Layers) -> DataFrame:
    """Pack the objects that landed since the last packing into few large files per UTC write date.

    The objects do not change, and the files that they landed in stay.  All
    later reads of the store take the packed files.  Returns every packed
    object with its ``write_date``; a filter on it reads that date's files only.
    """
    configure(spark)
    layers.require("raw", "silver")
    _rewrite_objects(spark, layers, [f for f in object_files(spark, layers.raw, layers.fmt) if f"/{CHANGES}/" not in f])
    packed = scan_folders(spark, layers.raw, written_folders(read_record(spark, layers.raw)), STORED_OBJECT_SCHEMA, layers.fmt)
    return packed.select("object_name", "written_at", "content_type", "content", F.col("written_date").alias("write_date"))


def erase_users(spark: SparkSession, layers: Layers, users: Sequence[str]) -> DataFrame:
    """Erase users from the raw store, silver and gold; what was removed, per user.

    An object concerns a user if one of its events has that ``user_id`` or its
    text names the user in double quotes, as broken objects may.  It is deleted,
    or cut down to its events that name none of the users.  Only files that hold
    something of the users are written again.  ``n_objects`` counts the objects
    that concerned a user, ``n_silver_rows`` the rows deleted from silver and
    ``n_gold_rows`` the user's event types there.

    Readers no longer see the users once this returns.  The replaced files stay
    in storage until it is cleaned up (see ``sources.raw.replaced_files``), and
    tables that other jobs made from silver have to be made again.
    """
    configure(spark)
    layers.require()
    users = list(dict.fromkeys(users))
    files = object_files(spark, layers.raw, layers.fmt)
    found = durable(read_objects(spark, layers.raw, files, layers.fmt)
                    .select("file", users_named(F.col("content"), users).alias("users")).where(F.size("users") > 0))
    of_users = F.coalesce(F.col("user_id").isin(users), F.lit(False))
    # Fixed before silver changes; at most one row per user and folder or event type.
    rows = current_silver(spark, layers).where(of_users)
    deleted = durable(rows.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("n")))
    silver_files = [file_name(r[0]) for r in rows.select(F.input_file_name()).distinct().collect()]

    touched = {file_name(r[0]) for r in found.select("file").distinct().collect()}
    folders = [f for f in written_folders(read_record(spark, layers.raw)) if any(f"/{f}/" in t for t in touched)]
    _rewrite_objects(
        spark, layers, [f for f in files if file_name(f) in touched or any(f"/{d}/" in file_name(f) for d in folders)],
        lambda objects: objects.withColumn("_users", users_named(F.col("content"), users))
        .withColumn("_rest", F.when(F.size("_users") > 0, events_without(F.col("content"), users)))
        .where((F.size("_users") == 0) | F.col("_rest").isNotNull())
        .withColumn("content", F.coalesce("_rest", "content")))
    if silver_files:
        rewrite_silver(spark, layers, lambda silver: silver.where(~of_users), files=silver_files)
    silver_to_gold(spark, layers)

    objects = found.select(F.explode("users").alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_objects"))
    events = deleted.groupBy("user_id").agg(F.sum("n").alias("n_silver_rows"), F.count(F.lit(1)).alias("n_gold_rows"))
    asked = spark.createDataFrame([(u,) for u in users], "user_id string")
    return asked.join(objects, "user_id", "left").join(events, "user_id", "left").na.fill(0)


def rebuild_with_changes(spark: SparkSession, layers: Layers, feed: str, at: datetime | None = None) -> DataFrame:
    """Rebuild silver and gold from the raw store; what changed in gold since the last entry of the change feed.

    The feed's record names the gold that its readers have.  A run that stops
    leaves that as it is, so the next one hands on the changes of both, once.
    """
    configure(spark)
    layers.require()
    known = read_record(spark, feed).sources
    if not known:
        if not latest_version(spark, layers.gold):
            silver_to_gold(spark, layers)
        known = {latest_version(spark, layers.gold)}
        commit(spark, feed, sources=known)
    # Names of gold's versions sort by time.
    old = table_scan(spark, max(known), layers.fmt)
    rebuild_from_bronze(spark, layers, at=at)
    new = latest_version(spark, layers.gold)
    changes = changed_counts(old, table_scan(spark, new, layers.fmt))
    folders = write_folder(changes, feed, layers.fmt)
    commit(spark, feed, folders, sources=[new])
    return scan_folders(spark, feed, folders, changes.schema, layers.fmt)


def replay_quarantine(spark: SparkSession, layers: Layers, quarantine_base: str, at: datetime | None = None) -> DataFrame:
    """Append events to silver that cleaning drops for a fault with a known cure; the appended rows.

    The cures are those of ``operators.quality.repaired_rows``.  Rows without
    one are written as the new quarantine below ``quarantine_base``, with their
    reason.  Events that silver holds, or that cleaning finds in other objects,
    are not appended.
    """
    configure(spark)
    layers.require("raw", "silver")
    at = at or run_stamp()
    objects = current_objects(spark, layers.raw, layers.fmt)
    faulty = durable(repaired_rows(objects))
    cured: Column = F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    events = faulty.where(cured).select(*EVENT_KEY).distinct()
    sound = read_bronze(objects).transform(require_user).transform(with_event_time).transform(require_event_time)
    known = replace_raw_column(sound).withColumn("event_date", utc_date(F.col("event_timestamp")))
    append_run(stamp_processing_time(append_new_events(events, known), at), layers, F.lit(True))
    replace_table(faulty.where(~cured).select("object_name", "content", "reason"), quarantine_base, fmt=layers.fmt)
    return current_silver(spark, layers).where(F.col("processing_timestamp") == F.lit(at)).select(*SILVER_COLUMNS)
