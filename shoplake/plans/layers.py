"""Jobs that move data between the layers and keep tables readable.

Locations come in as a ``Layers`` value of Hadoop URIs, so the same jobs run
on any file system Spark can reach.  Rewrites of a table (gold recount,
silver compaction, date partitioning) write a fresh version folder and then
switch the catalog name to it in one metadata update, so readers by name see
the old or the new table, never a half-written one.  Old version folders
are left in place for readers that still hold them.

Silver keeps a record of the folders in force (``sources.record``).  Batch runs,
streamed runs and rewrites all change it by one entry each, so they can follow
each other or overlap in any order: a run's rows appear all at once, rows
appended while silver is rewritten stay, and each run of either kind starts from
what all others have read and appended.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators.clean import clean_events, run_stamp
from ..operators.ingest import ACCEPTED, encode_json, ingest_report, object_name, with_contract_outcome
from ..operators.quality import require_valid_silver, requests_landed_reconcile
from ..operators.summary import count_by, distinct_events, summarize_events
from ..schema import DAILY_SUMMARY_SCHEMA, DATED_SILVER_SCHEMA, EVENT_KEY, SILVER_COLUMNS
from ..session import checkpoint_root, configure, durable
from ..sources.bronze import read_bronze
from ..sources.catalog import create_namespace, register_external, register_view, sql_select
from ..sources.raw import current_objects, file_name, object_files, read_objects
from ..sources.record import CHANGES, Record, commit, read_record, scan_folders, write_folder
from ..sources.tables import latest_version, subfolders, table_append, table_exists, table_scan

log = logging.getLogger(__name__)

GOLD_TABLE = "analytics.user_event_summary"

Result = TypeVar("Result")

# Raw store: one row per object; request_id links an object to the request
# that landed it (NULL for objects from other producers).
RAW_COLUMNS = ("object_name", "written_at", "content_type", "content", "request_id")


@dataclass(frozen=True)
class Layers:
    """Where each layer lives.  All paths are Hadoop URIs."""

    raw: str
    silver: str
    gold: str
    fmt: str = "parquet"

    def require(self, *names: str) -> "Layers":
        """Fail before any work when one of the named locations (all by default) is missing."""
        for name in names or ("raw", "silver", "gold"):
            if not getattr(self, name):
                raise ValueError(f"the {name} location is not configured")
        return self


def _new_version(base: str) -> str:
    return f"{base.rstrip('/')}/v{datetime.now(timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, base: str, name: str | None = None, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version below ``base``; rebind ``name`` to it if given.

    Rows of a partitioned table meet by partition value first, so that each
    folder gets a few well-sized files instead of one per task.
    """
    path = _new_version(base)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if name:
        (register_view if partition_by else register_external)(df.sparkSession, name, path, fmt)
    return path


# -- silver in force ------------------------------------------------------------

def silver_rows(spark: SparkSession, layers: Layers, folders: Iterable[str]) -> DataFrame:
    """Rows of some of silver's folders with their UTC event date.

    A folder from before silver had a record may lack the date; it is then
    worked out from the event time.
    """
    folders = list(folders)
    recorded = [f for f in folders if f.startswith(CHANGES)]
    parts = [scan_folders(spark, layers.silver, recorded, DATED_SILVER_SCHEMA, layers.fmt)] if recorded or not folders else []
    for folder in set(folders) - set(recorded):
        rows = table_scan(spark, f"{layers.silver.rstrip('/')}/{folder}".rstrip("/"), layers.fmt)
        parts.append(rows.select(*SILVER_COLUMNS, "event_date") if "event_date" in rows.columns else with_event_date(rows))
    return reduce(DataFrame.unionByName, parts)


def current_silver(spark: SparkSession, layers: Layers) -> DataFrame:
    """All rows of the silver in force; none if nothing was appended yet."""
    return silver_rows(spark, layers, read_record(spark, layers.silver).folders)


def _change_silver(spark: SparkSession, layers: Layers, **change) -> Record | None:
    """Commit a change; silver's view, if it has a name, follows."""
    record = commit(spark, layers.silver, **change)
    if record and record.name:
        columns = ", ".join(DATED_SILVER_SCHEMA.names)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in DATED_SILVER_SCHEMA)
        spark.sql(f"CREATE OR REPLACE VIEW {record.name} AS " + (" UNION ALL ".join(
            f"SELECT {columns} FROM {layers.fmt}.`{layers.silver.rstrip('/')}/{folder}`" for folder in record.folders)
            or f"SELECT {nothing} WHERE false"))
    return record


def append_run(rows: DataFrame, layers: Layers, known: Column | None = None, sources: Iterable[str] = ()) -> None:
    """Append a run's rows to silver, all at once, one folder per UTC event date.

    With ``known``, a condition on silver rows, rows are left out whose event
    key one of the rows that meet it has.  If another run appends meanwhile,
    the rows just written are checked against the other's before they count,
    so two runs side by side cannot both add a key.
    """
    spark, checked = rows.sparkSession, set()
    rows = with_event_date(rows)
    if known is not None:
        rows = rows.persist()
    first = rows
    while True:
        record = read_record(spark, layers.silver)
        if known is not None and (unchecked := set(record.folders) - checked):
            rows = append_new_events(rows, silver_rows(spark, layers, unchecked).where(known))
        folders = write_folder(rows, layers.silver, layers.fmt, ("event_date",))
        if _change_silver(spark, layers, added=folders, sources=sources, seen=record if known is not None else None):
            first.unpersist()
            return
        checked |= set(record.folders)
        rows = scan_folders(spark, layers.silver, folders, DATED_SILVER_SCHEMA, layers.fmt)


def replace_silver(rows: DataFrame, layers: Layers, name: str | None = None) -> None:
    """Put ``rows`` in force in place of all that silver holds at the call, one folder per UTC event date."""
    spark = rows.sparkSession
    record = read_record(spark, layers.silver)
    _change_silver(spark, layers, added=write_folder(with_event_date(rows), layers.silver, layers.fmt, ("event_date",)),
                   replaced=record.folders, name=name)


def rewrite_silver(spark: SparkSession, layers: Layers, change: Callable[[DataFrame], DataFrame],
                   name: str | None = None, files: Iterable[str] | None = None) -> None:
    """Replace silver's rows by what ``change`` makes of them; rows appended meanwhile stay as they are.

    With ``files`` only the folders that hold one of these are written again.
    Fails without a trace if another rewrite finished first.
    """
    folders = read_record(spark, layers.silver).folders
    if files is not None:
        # A folder without a name is the location itself, which holds every file outside of the named ones.
        named = {f: next((d for d in folders if d and f"/{d}/" in f), "") for f in files}
        folders = [d for d in folders if d in set(named.values())]
    rows = change(silver_rows(spark, layers, folders))
    _change_silver(spark, layers, added=write_folder(with_event_date(rows), layers.silver, layers.fmt, ("event_date",)),
                   replaced=folders, name=name)


# -- collection ---------------------------------------------------------------

def land_requests(requests: DataFrame, raw_path: str, fmt: str = "parquet",
                  salt: str | None = None, max_attempts: int = 8, partitioned: bool = True,
                  report_base: str | None = None) -> DataFrame:
    """Judge requests and append each accepted one to the raw store as an object.

    Requests already landed (their request_id is in the raw store) are
    skipped, so a rerun or a restart never lands a request twice.  Names are
    checked for collisions against each other and the store; a collision
    re-draws the suffix.  Returns the landed rows: request_id, object_name
    and the four fields.

    A new store is partitioned by ``written_date`` when ``partitioned``.  An
    object is written at its request's arrival time, so against a
    partitioned store both checks read only the arrival dates of the
    incoming requests.  With ``report_base`` the requests per outcome are
    written there as a new version, for the producers.
    """
    if not raw_path:
        raise ValueError("the raw location is not configured")
    spark = requests.sparkSession
    configure(spark)
    checkpoint_root(spark)
    salt = salt or uuid.uuid4().hex
    # Each body is parsed and judged once; the landed rows and the outcome
    # report both come from this materialised judgement.
    judged = durable(with_contract_outcome(requests, ("request_id", "received_at", "content_type"),
                                           with_fields=True))
    accepted = judged.where(F.col("outcome") == ACCEPTED).drop("outcome")
    existing = table_scan(spark, raw_path, fmt) if table_exists(spark, raw_path) else None
    by_date = existing is None and partitioned or existing is not None and "written_date" in existing.columns
    if existing is not None and by_date:
        days = [r[0] for r in requests.select(utc_date(F.col("received_at")).alias("d")).distinct().collect()]
        existing = existing.where(F.col("written_date").isin(days))
    if existing is not None:
        landed_ids = existing.where(F.col("request_id").isNotNull()).select("request_id")
        accepted = accepted.join(landed_ids, "request_id", "left_anti")
    # Fixed before writing: the checkpoint keeps the rows that were landed
    # even after the raw store (which the anti-join reads) has grown.
    named = durable(accepted.withColumn("attempt", F.lit(0)).withColumn(
        "object_name", object_name(F.col("received_at"), F.col("request_id"), salt)))
    for _ in range(max_attempts):
        taken = named.groupBy("object_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        clashes = named.join(taken, "object_name", "left_semi")
        if existing is not None:
            clashes = clashes.unionByName(named.join(existing.select("object_name"), "object_name", "left_semi"))
        clashing_ids = clashes.select("request_id").distinct().cache()
        if clashing_ids.isEmpty():
            clashing_ids.unpersist()
            break
        bumped = named.join(clashing_ids.withColumn("bump", F.lit(1)), "request_id", "left").na.fill(0, ["bump"])
        named = (bumped.withColumn("attempt", F.col("attempt") + F.col("bump"))
                 .withColumn("object_name", object_name(F.col("received_at"), F.col("request_id"), salt,
                                                        F.col("attempt")))
                 .drop("bump"))
        named = durable(named)
    else:
        raise RuntimeError("could not draw unique object names")
    objects = named.select(
        "object_name", F.col("received_at").alias("written_at"),
        F.lit("application/json").alias("content_type"), encode_json(named).alias("content"), "request_id")
    if by_date:
        objects = objects.withColumn("written_date", utc_date(F.col("written_at")))
    table_append(objects, raw_path, fmt, partition_by=("written_date",) if by_date else ())
    if report_base:
        replace_table(ingest_report(judged), report_base, fmt=fmt)
    return named.select("request_id", "object_name", "user_id", "event_type", "item_id", "timestamp")


# -- bronze to silver ---------------------------------------------------------

def clean_raw(objects: DataFrame, at: datetime | None = None) -> DataFrame:
    """All raw objects cleaned into silver rows with one processing time."""
    return clean_events(read_bronze(objects), at)


def append_new_events(cleaned: DataFrame, silver: DataFrame | None, dates: list | None = None) -> DataFrame:
    """Cleaned rows whose event key silver does not hold yet (NULLs equal).

    When silver has an ``event_date``, only the silver dates that
    occur among the new rows are read: the dates (one per calendar day, so
    bounded by the span of the new rows, not their number) are collected
    and become a partition filter, and the date joins with the key.  Files
    without date folders are skipped by their smallest and largest event
    time.  A caller that knows the dates already passes them as ``dates``.
    """
    if silver is None:
        return cleaned
    if "event_date" not in silver.columns:
        old = silver.select(*EVENT_KEY)
        cond = [cleaned[k].eqNullSafe(old[k]) for k in EVENT_KEY]
        return cleaned.join(old, cond, "left_anti")
    new = cleaned.withColumn("_date", utc_date(F.col("event_timestamp")))
    if dates is None:
        dates = [r[0] for r in new.select("_date").distinct().collect()]
    old = silver.where(F.col("event_date").isin(dates)).select(*EVENT_KEY, F.col("event_date").alias("_day"))
    if dates:
        first, last = (datetime.combine(d, time(), timezone.utc) for d in (min(dates), max(dates)))
        old = old.where((F.col("event_timestamp") >= F.lit(first)) &
                        (F.col("event_timestamp") < F.lit(last + timedelta(days=1))))
    # The join sorts by its first key, where events differ most.
    cond = [new[k].eqNullSafe(old[k]) for k in reversed(EVENT_KEY)] + [new["_date"] == old["_day"]]
    return new.join(old, cond, "left_anti").drop("_date")


def bronze_to_silver(spark: SparkSession, layers: Layers, only_new: bool = False,
                     objects: DataFrame | None = None, at: datetime | None = None,
                     resume: bool = False) -> DataFrame:
    """Clean the raw store (or ``objects``) and append the rows to silver.

    With ``only_new`` rows whose key silver holds already are skipped, which
    makes reruns and retries safe.  With ``resume`` only the rows that a
    stopped run with the same stamp ``at`` appended are skipped.
    Returns all rows with the run's stamp, read back.
    """
    configure(spark)
    layers.require("raw", "silver")
    at = at or run_stamp()
    objects = objects if objects is not None else current_objects(spark, layers.raw, layers.fmt)
    of_this_run = F.col("processing_timestamp") == F.lit(at)
    append_run(clean_raw(objects, at), layers, F.lit(True) if only_new else of_this_run if resume else None)
    return current_silver(spark, layers).where(of_this_run).select(*SILVER_COLUMNS)


def clean_arrived(spark: SparkSession, layers: Layers, at: datetime | None = None) -> DataFrame:
    """Clean the raw files that no run has read yet and append the events that silver lacks.

    Streamed runs (``streaming.incremental_clean``) and these share silver's
    record of files, so either goes on where the other stopped.  A run that
    was stopped has read nothing.  Returns the rows with the run's stamp.
    """
    configure(spark)
    layers.require("raw", "silver")
    at = at or run_stamp()
    read = read_record(spark, layers.silver).sources
    if files := [f for f in object_files(spark, layers.raw, layers.fmt) if file_name(f) not in read]:
        append_run(clean_raw(read_objects(spark, layers.raw, files, layers.fmt), at), layers, F.lit(True),
                   map(file_name, files))
    return current_silver(spark, layers).where(F.col("processing_timestamp") == F.lit(at)).select(*SILVER_COLUMNS)


def backfill_days(spark: SparkSession, layers: Layers, objects: DataFrame, first_day: date, last_day: date,
                  at: datetime | None = None) -> DataFrame:
    """Reprocess objects written on ``first_day``..``last_day`` (UTC), appending only new keys."""
    day = utc_date(F.col("written_at"))
    chosen = objects.where((day >= F.lit(first_day)) & (day <= F.lit(last_day)))
    return bronze_to_silver(spark, layers, only_new=True, objects=chosen, at=at)


# -- silver to gold and publishing ----------------------------------------------

def silver_to_gold(spark: SparkSession, layers: Layers, distinct: bool = False, name: str | None = None) -> str:
    """Recount gold over all of silver into a new version folder, rows sorted.

    Returns the folder.  With ``name`` the catalog table is switched to the
    new folder once it is complete, so readers by name never see a partial
    gold; otherwise publishing by name is a separate step.
    """
    configure(spark)
    silver = current_silver(spark, layers)
    gold = summarize_events(distinct_events(silver) if distinct else silver)
    return replace_table(gold, layers.gold, name=name, fmt=layers.fmt)


def current_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    """The newest complete gold."""
    return table_scan(spark, latest_version(spark, layers.gold) or layers.gold, layers.fmt)


def publish_summary(spark: SparkSession, gold_path: str, name: str = GOLD_TABLE, fmt: str = "parquet",
                    namespace_location: str | None = None) -> DataFrame:
    """Create the namespace if absent, bind the name to the gold files, read by name."""
    create_namespace(spark, name.split(".")[0], namespace_location)
    register_external(spark, name, gold_path, fmt)
    return sql_select(spark, f"SELECT * FROM {name}")


def rebuild_from_bronze(spark: SparkSession, layers: Layers, objects: DataFrame | None = None,
                        at: datetime | None = None) -> DataFrame:
    """Replace silver by all raw objects cleaned, then gold by counts over it."""
    configure(spark)
    objects = objects if objects is not None else current_objects(spark, layers.raw, layers.fmt)
    replace_silver(clean_raw(objects, at or run_stamp()), layers)
    return table_scan(spark, silver_to_gold(spark, layers), layers.fmt)


def with_retries(step: Callable[[bool], Result], retries: int) -> Result:
    """The step's result; a failed step runs again up to ``retries`` times, told that it does."""
    for attempt in range(retries):
        try:
            return step(attempt > 0)
        except Exception:
            log.warning("attempt %d failed, trying again", attempt + 1, exc_info=True)
    return step(retries > 0)


def refresh(spark: SparkSession, requests: DataFrame, layers: Layers, safe: bool = True,
            name: str = GOLD_TABLE, retries: int = 1, namespace_location: str | None = None,
            at: datetime | None = None) -> DataFrame:
    """One daily run: land requests, clean all raw data, append, recount gold, publish.

    ``safe=False`` is the plain run: silver gets every cleaned row again.
    ``safe=True`` appends only keys silver lacks and lands only requests not
    landed before, so a repeated or retried run leaves silver and gold as
    they are.  A failed step is retried ``retries`` times on its own, then
    stops the run.  A stopped run goes on without counting an event twice
    when it is called again with its stamp ``at``.  Gold is only recounted
    once the run's rows keep silver's promises.
    """
    layers.require()
    resumed, at = at is not None, at or run_stamp()
    with_retries(lambda again: land_requests(requests, layers.raw, layers.fmt), retries)
    appended = with_retries(
        lambda again: bronze_to_silver(spark, layers, only_new=safe, at=at, resume=again or resumed), retries)
    require_valid_silver(appended)
    gold_path = with_retries(lambda again: silver_to_gold(spark, layers), retries)
    return with_retries(lambda again: publish_summary(spark, gold_path, name, layers.fmt, namespace_location),
                         retries)


def restore_silver(spark: SparkSession, layers: Layers, undo_from: datetime, removed_base: str) -> DataFrame:
    """Undo the runs stamped ``undo_from`` or later: silver loses their rows and gold is recounted.

    The removed rows are saved below ``removed_base`` before the smaller
    silver comes into force.  Restoring again finds none and only recounts.
    """
    configure(spark)
    undone = F.coalesce(F.col("processing_timestamp") >= F.lit(undo_from), F.lit(False))

    def without_undone(silver: DataFrame) -> DataFrame:
        replace_table(silver.where(undone).select(*SILVER_COLUMNS), removed_base, fmt=layers.fmt)
        return silver.where(~undone)

    if not current_silver(spark, layers).where(undone).isEmpty():
        rewrite_silver(spark, layers, without_undone)
    return table_scan(spark, silver_to_gold(spark, layers), layers.fmt)


def recover_lost_requests(spark: SparkSession, requests: DataFrame, layers: Layers,
                          at: datetime | None = None) -> DataFrame:
    """After an outage, land accepted requests whose event the raw store lacks, then bring silver and gold up to date.

    Every step adds only what is missing, so a stopped or repeated run ends
    like one clean run.  Returns the rows appended to silver, those of a
    stopped run included when called with its stamp ``at``.
    """
    layers.require()
    lost = requests_landed_reconcile(requests, current_objects(spark, layers.raw, layers.fmt)).where("problem = 'not_landed'")
    # Fixed before landing, which adds to the store that the search reads.
    land_requests(durable(requests.join(lost.select(F.col("id").alias("request_id")), "request_id", "left_semi")),
                  layers.raw, layers.fmt)
    appended = bronze_to_silver(spark, layers, only_new=True, at=at)
    silver_to_gold(spark, layers)
    return appended


# -- rewrites and merges --------------------------------------------------------

def compact_silver(silver: DataFrame) -> DataFrame:
    """One row per event key, keeping the copy appended first."""
    return (silver.groupBy(*EVENT_KEY).agg(F.min("processing_timestamp").alias("processing_timestamp"))
            .select(*SILVER_COLUMNS))


def with_event_date(silver: DataFrame) -> DataFrame:
    """Silver rows unchanged plus their UTC event date, the partition column."""
    return silver.select(*SILVER_COLUMNS, utc_date(F.col("event_timestamp")).alias("event_date"))


def daily_summary(events: DataFrame) -> DataFrame:
    """Distinct events per (UTC date, user, event type)."""
    return count_by(events.withColumn("event_date", utc_date(F.col("event_timestamp"))),
                    ("event_date", "user_id", "event_type"), "n_events")


def merge_counts(old: DataFrame, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Upsert: add ``delta`` counts to ``old`` by key (NULLs equal); untouched rows keep theirs."""
    a, b = old.alias("a"), delta.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    merged = a.join(b, cond, "full_outer")
    return merged.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        (F.coalesce(F.col(f"a.{value}"), F.lit(0)) + F.coalesce(F.col(f"b.{value}"), F.lit(0))).alias(value))


def user_profile(events: DataFrame) -> DataFrame:
    """Per user: first and last event time, events, purchases and distinct items.

    Two grouped aggregates (per user and item, then per user) count distinct
    items without replicating rows.
    """
    per_item = events.groupBy("user_id", "item_id").agg(
        F.min("event_timestamp").alias("lo"), F.max("event_timestamp").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_type") == "purchase").alias("p"))
    return per_item.groupBy("user_id").agg(
        F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"), F.sum("n").alias("n_events"),
        F.sum("p").alias("n_purchases"), F.count("item_id").alias("n_items"))


def merge_user_profile(old: DataFrame, history: DataFrame, new_events: DataFrame) -> DataFrame:
    """Upsert new events into a profile table.

    Counts add up; first and last times take the min and max; a new item
    only counts when the user's history does not hold it already.
    """
    new_items = (new_events.where(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
                 .join(history.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti"))
    delta = (new_events.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_seen"), F.max("event_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("event_type") == "purchase").alias("n_purchases"))
        .join(new_items.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items")), "user_id", "left"))
    a, b = old.alias("a"), delta.alias("b")
    m = a.join(b, F.col("a.user_id") == F.col("b.user_id"), "full_outer")

    def add(c):
        return (F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)

    return m.select(
        F.coalesce(F.col("a.user_id"), F.col("b.user_id")).alias("user_id"),
        F.least(F.col("a.first_seen"), F.col("b.first_seen")).alias("first_seen"),
        F.greatest(F.col("a.last_seen"), F.col("b.last_seen")).alias("last_seen"),
        add("n_events"), add("n_purchases"), add("n_items"))


def upsert_daily_summary(spark: SparkSession, layers: Layers, summary_base: str,
                         objects: DataFrame | None = None, at: datetime | None = None) -> DataFrame:
    """Merge newly landed events into the daily (date, user, type) summary.

    New events are the cleaned raw rows whose key silver lacks.  Only the
    summary's dates on which they happened are written again, and they all
    change at once; a summary that has no folder per date yet gets them with
    the first merge.  The summary's record names the runs it counts, so a
    merge that stopped is finished, and one that did not is left alone, by
    a call with its stamp ``at``.
    """
    at = at or run_stamp()
    record = read_record(spark, summary_base)
    if not record.number and not record.folders:
        raise ValueError(f"no summary below {summary_base}")
    appended = bronze_to_silver(spark, layers, only_new=True, objects=objects, at=at)
    run = at.astimezone(timezone.utc).isoformat()
    if run not in record.sources:
        dates = {r[0].isoformat() for r in appended.select(utc_date(F.col("event_timestamp"))).distinct().collect()}
        touched = [f for f in record.folders if not f.startswith(CHANGES) or f.rpartition("=")[2] in dates]
        merged = merge_counts(_summary_rows(spark, summary_base, touched, layers.fmt), daily_summary(appended),
                              ["event_date", "user_id", "event_type"], "n_events")
        written = write_folder(merged, summary_base, layers.fmt, ("event_date",))
        record = commit(spark, summary_base, [f"{folder}/{day}" for folder in written
                                              for day in subfolders(spark, f"{summary_base}/{folder}")], touched, [run])
    return _summary_rows(spark, summary_base, record.folders, layers.fmt)


def _summary_rows(spark: SparkSession, base: str, folders: Iterable[str], fmt: str) -> DataFrame:
    """Rows of some of the daily summary's folders."""
    folders = list(folders)
    recorded = [f for f in folders if f.startswith(CHANGES)]
    rows = scan_folders(spark, base, recorded, DAILY_SUMMARY_SCHEMA, fmt)
    for folder in set(folders) - set(recorded):
        rows = rows.unionByName(table_scan(spark, f"{base}/{folder}".rstrip("/"), fmt))
    return rows


def upsert_user_profile(spark: SparkSession, layers: Layers, profile_base: str,
                        objects: DataFrame | None = None, at: datetime | None = None) -> DataFrame:
    """Merge newly landed events into the per-user profile table (see ``merge_user_profile``)."""
    at = at or run_stamp()
    current = latest_version(spark, profile_base)
    if current is None:
        raise ValueError(f"no profile below {profile_base}")
    appended = bronze_to_silver(spark, layers, only_new=True, objects=objects, at=at)
    history = current_silver(spark, layers).where(F.col("processing_timestamp") != F.lit(at))
    merged = merge_user_profile(table_scan(spark, current, layers.fmt), history, appended)
    return table_scan(spark, replace_table(merged, profile_base, fmt=layers.fmt), layers.fmt)


# Reference SQL (DuckDB dialect, over a view named silver_events).
COMPACT_SILVER_SQL = (
    "SELECT user_id, event_type, item_id, event_timestamp, min(processing_timestamp) AS processing_timestamp "
    "FROM silver_events GROUP BY 1, 2, 3, 4")

PARTITION_SILVER_BY_DATE_SQL = (
    "SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date FROM silver_events")
