"""Data-quality accounts of the raw and silver layers.

Each report is a grouped aggregate over the layer, computed next to the
data; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import canonical_event_type_udf
from ..functions.time import parse_event_time, seconds_between, time_shape, trim_space, utc_date
from ..schema import CONTRACT_FIELDS, EVENT_KEY, SILVER_COLUMNS
from ..session import durable
from ..sources.bronze import read_bronze, record_fields
from .clean import require_event_time, require_user, with_event_time
from .ingest import project_contract

_KEY = list(EVENT_KEY)


def time_format_profile(rows: DataFrame) -> DataFrame:
    """Shapes of raw time texts (digits as '9'), how many rows and how many parse."""
    return (rows.select(time_shape(F.col("timestamp")).alias("shape"), "timestamp",
                        parse_event_time(F.col("timestamp")).isNotNull().alias("ok"))
            .groupBy("shape").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("ok").alias("n_parsed"),
                                  F.min("timestamp").alias("example")))


def late_arrivals(objects: DataFrame, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Kept raw rows written more than ``max_delay_seconds`` after their event time."""
    rows = read_bronze(objects, keep=("object_name", "written_at"))
    kept = (rows.withColumn("event_timestamp", parse_event_time(F.col("timestamp")))
            .where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .withColumn("delay_seconds", seconds_between(F.col("written_at"), F.col("event_timestamp"))))
    return (kept.where(F.col("delay_seconds") > max_delay_seconds)
            .select("object_name", "user_id", "event_type", "item_id", "event_timestamp", "written_at",
                    "delay_seconds"))


def bronze_quality_report(objects: DataFrame) -> DataFrame:
    """Per UTC write day: objects, rows, unreadable, no user, bad time, kept, repeats.

    One read of the objects serves every count: an object that yields no
    event still gives one row without a position, so each object has exactly
    one row at position 0 or without a position.
    A kept row repeats when its event key occurred in an earlier kept row,
    ordering rows by write time, object name and position in the object.
    The earliest occurrence of a key has the key's smallest write time, so
    its day is the day of that minimum (ties share an instant, hence a day);
    repeats per day are the kept rows less the first occurrences.
    """
    # Parsed once and materialised: the per-day counts and the per-key first
    # occurrences both read these rows.
    rows = durable(read_bronze(objects, keep=("written_at",), keep_empty=True)
                   .withColumn("event_timestamp", parse_event_time(F.col("timestamp")))
                   .withColumn("day", utc_date(F.col("written_at"))))
    is_row = F.col("position").isNotNull()
    first_of_object = F.col("position").isNull() | (F.col("position") == 0)
    all_null = F.coalesce(*[F.col(f) for f in CONTRACT_FIELDS]).isNull()
    no_user = is_row & F.col("user_id").isNull()
    bad_time = is_row & F.col("user_id").isNotNull() & F.col("event_timestamp").isNull()
    kept = is_row & F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    counts = rows.groupBy("day").agg(
        F.count_if(first_of_object).alias("n_objects"), F.count_if(is_row).alias("n_rows"),
        F.count_if(is_row & all_null).alias("n_unreadable"), F.count_if(no_user).alias("n_null_user"),
        F.count_if(bad_time).alias("n_bad_time"), F.count_if(kept).alias("n_kept"))
    firsts = (rows.where(kept)
              .groupBy(*_KEY).agg(F.min("written_at").alias("first_written"))
              .groupBy(utc_date(F.col("first_written")).alias("day")).agg(F.count(F.lit(1)).alias("n_first")))
    report = counts.join(firsts, "day", "left").na.fill(0, ["n_first"])
    return report.select(
        "day", "n_objects", "n_rows", "n_unreadable", "n_null_user", "n_bad_time", "n_kept",
        (F.col("n_kept") - F.col("n_first")).alias("n_repeat"))


def _fault() -> Column:
    """Why cleaning would drop a raw row, first match wins; NULL for a sound one."""
    return (F.when(F.col("position").isNull(), "empty")
            .when(~F.col("readable"), "unreadable")
            .when(F.col("user_id").isNull(), "no_user")
            .when(F.col("event_timestamp").isNull(), "bad_time"))


def quarantine_rows(objects: DataFrame) -> DataFrame:
    """Raw rows cleaning would drop, with the reason; objects with no rows as 'empty'.

    Reasons, first match wins: 'unreadable' (not valid JSON), 'no_user',
    'bad_time'.  Repeats are not quarantined.  One read, with empty objects
    kept as rows without a position, serves all four reasons.
    """
    rows = (read_bronze(objects, keep=("object_name", "content"), with_readable=True, keep_empty=True)
            .withColumn("event_timestamp", parse_event_time(F.col("timestamp"))))
    return rows.select("object_name", "content", _fault().alias("reason")).where(F.col("reason").isNotNull())


def repaired_rows(objects: DataFrame) -> DataFrame:
    """Quarantined rows with their reason, and their event key with known faults put right.

    A missing user is taken from the key ``userId``, which some clients send.
    A time that does not parse may be ten digits, seconds since 1970, or a UTC
    date and time as ``MM/dd/yyyy HH:mm:ss``.  What has no cure stays NULL.
    """
    rows = (read_bronze(objects, keep=("object_name", "content"), with_readable=True, keep_empty=True,
                        fields=(*CONTRACT_FIELDS, "userId")).transform(with_event_time))
    text = trim_space(F.col("timestamp"))
    month_first = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
    cured = (F.when(text.rlike(r"^\d{10}$"), F.timestamp_seconds(text.try_cast("long")))
             .when(text.rlike(month_first), parse_event_time(F.regexp_replace(text, month_first, "$3-$1-$2 $4"))))
    return rows.withColumn("reason", _fault()).where(F.col("reason").isNotNull()).select(
        "object_name", "content", "reason", F.coalesce("user_id", "userId").alias("user_id"), "event_type", "item_id",
        F.coalesce("event_timestamp", cured).alias("event_timestamp"))


def schema_drift_report(objects: DataFrame) -> DataFrame:
    """Fields that producers send, by JSON type: in how many records, and when first and last."""
    return (record_fields(objects).groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("written_at").alias("first_written_at"),
                 F.max("written_at").alias("last_written_at"))
            .select("field", "json_type", F.col("field").isin(*CONTRACT_FIELDS).alias("declared"), "n_records",
                    "first_written_at", "last_written_at"))


def silver_repeat_keys(silver: DataFrame) -> DataFrame:
    """Event keys silver holds more than once, with first and last processing times."""
    return (silver.groupBy(*_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("processing_timestamp").alias("first_processed"),
                 F.max("processing_timestamp").alias("last_processed"))
            .where(F.col("n_rows") > 1))


def silver_run_history(silver: DataFrame) -> DataFrame:
    """What each run (one processing time) appended: rows, new keys, repeats, time range.

    Rows are first reduced to one per (key, run); a key's first run then
    comes from a window over that key's runs, which hold at most one row per
    run.
    """
    per_key_run = silver.groupBy(*_KEY, "processing_timestamp").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("processing_timestamp").over(Window.partitionBy(*_KEY))
    flagged = per_key_run.withColumn("is_new", F.col("processing_timestamp") == first)
    keys = flagged.groupBy("processing_timestamp").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("is_new"), F.col("n")).otherwise(0)).alias("n_new_keys"))
    times = silver.groupBy("processing_timestamp").agg(
        F.min("event_timestamp").alias("min_event_time"), F.max("event_timestamp").alias("max_event_time"))
    return (keys.join(times, "processing_timestamp")
            .select("processing_timestamp", "n_rows", "n_new_keys",
                    (F.col("n_rows") - F.col("n_new_keys")).alias("n_repeats"), "min_event_time",
                    "max_event_time"))


def silver_constraint_check(silver: DataFrame) -> DataFrame:
    """Rows that break silver's promises; a clean table gives no rows.

    Nullness rules, first match wins, give one row each; a row equal in all
    five columns to another gives one 'repeated_row' per extra copy.
    """
    rule = (F.when(F.col("user_id").isNull(), "null_user")
            .when(F.col("event_timestamp").isNull(), "null_event_time")
            .when(F.col("processing_timestamp").isNull(), "null_processing_time"))
    nulls = silver.select(*SILVER_COLUMNS, rule.alias("problem")).where(F.col("problem").isNotNull())
    repeats = (silver.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .select(*SILVER_COLUMNS, F.explode(F.array_repeat(F.lit("repeated_row"), (F.col("n") - 1).cast("int")))
                       .alias("problem")))
    return nulls.unionByName(repeats)


class SilverConstraintError(ValueError):
    """Silver broke one of its promises; readers must not rely on it yet."""


def require_valid_silver(silver: DataFrame, show: int = 20) -> DataFrame:
    """Fail the run when silver breaks a promise; otherwise return silver unchanged.

    Only a bounded sample of the violations (``show`` rows) and their counts
    per problem reach the driver.
    """
    problems = silver_constraint_check(silver)
    counts = {r["problem"]: r["n"] for r in problems.groupBy("problem").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts:
        sample = [r.asDict() for r in problems.limit(show).collect()]
        raise SilverConstraintError(f"silver breaks its promises: {counts}; for example {sample}")
    return silver


def gold_overcount(silver: DataFrame) -> DataFrame:
    """How far plain row counts overstate distinct events per (user, type)."""
    per_key = silver.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n"))
    pair = per_key.groupBy("user_id", "event_type").agg(
        F.sum("n").alias("reported"), F.count(F.lit(1)).alias("distinct_events"))
    return (pair.where(F.col("reported") > F.col("distinct_events"))
            .select("user_id", "event_type", "reported", "distinct_events",
                    (F.col("reported") - F.col("distinct_events")).alias("excess"),
                    ((F.col("reported") - F.col("distinct_events")) / F.col("reported")).alias("excess_share")))


def event_type_profile(events: DataFrame) -> DataFrame:
    """Every raw event-type spelling with events, users and a normalised form.

    Spellings are aggregated first, so the Python normalisation sees one row
    per distinct spelling, not per event.
    """
    per_user = events.groupBy("event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    spellings = per_user.groupBy("event_type").agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users"))
    return spellings.withColumn("canonical", canonical_event_type_udf(F.col("event_type")))


def bronze_silver_reconcile(cleaned: DataFrame, silver: DataFrame) -> DataFrame:
    """Event keys present on exactly one side: 'bronze_only' or 'silver_only'.

    Both sides are tagged and grouped by key (NULLs equal), which needs no
    null-safe join.
    """
    tagged = (cleaned.select(*_KEY, F.lit(1).alias("b"), F.lit(0).alias("s"))
              .unionByName(silver.select(*_KEY, F.lit(0).alias("b"), F.lit(1).alias("s"))))
    sides = tagged.groupBy(*_KEY).agg(F.max("b").alias("b"), F.max("s").alias("s"))
    return (sides.where(F.col("b") + F.col("s") == 1)
            .select(*_KEY, F.when(F.col("b") == 1, "bronze_only").otherwise("silver_only").alias("side")))


def requests_landed_reconcile(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Accepted requests whose event never landed, and raw objects no accepted request explains.

    Events are equal when all four texts are; a resend counts as landed when
    either copy did.  An object is explained when it holds events and each
    equals an accepted request's.
    """
    sent = project_contract(requests)
    held = read_bronze(objects, keep=("object_name", "written_at"), keep_empty=True)
    fields = list(CONTRACT_FIELDS)
    missing = sent.join(held.select(*fields), fields, "left_anti").select(
        F.lit("not_landed").alias("problem"), F.col("request_id").alias("id"), F.col("received_at").alias("seen_at"))
    unexplained = held.join(sent.select(*fields), fields, "left_anti").select(
        F.lit("unexplained").alias("problem"), F.col("object_name").alias("id"), F.col("written_at").alias("seen_at"))
    return missing.unionByName(unexplained).distinct()


def event_load_delay(objects: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per UTC day of landing: events, how many reached silver, and their mean and longest delay in seconds.

    Each side's earliest time per event key comes from one grouped aggregate
    over both, which treats NULLs as equal without a null-safe join.
    """
    rows = read_bronze(objects, keep=("written_at",)).transform(with_event_time)
    landed = rows.transform(require_user).transform(require_event_time).select(
        *_KEY, F.col("written_at").alias("landed_at"), F.lit(None).cast("timestamp").alias("loaded_at"))
    known = loaded.select(*_KEY, F.lit(None).cast("timestamp").alias("landed_at"),
                          F.col("processing_timestamp").alias("loaded_at"))
    events = (landed.unionByName(known).groupBy(*_KEY)
              .agg(F.min("landed_at").alias("landed_at"), F.min("loaded_at").alias("loaded_at"))
              .where("landed_at IS NOT NULL"))
    delay = seconds_between(F.col("loaded_at"), F.col("landed_at"))
    return events.groupBy(utc_date(F.col("landed_at")).alias("write_date")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count("loaded_at").alias("n_loaded"),
        F.avg(delay).alias("avg_delay_seconds"), F.max(delay).cast("double").alias("max_delay_seconds"))


def rejections_by_replica(judged: DataFrame) -> DataFrame:
    """Outcomes per service replica and UTC hour, with their share of that hour."""
    counts = (judged.withColumn("hour", F.date_trunc("hour", F.col("received_at")))
              .groupBy("replica", "hour", "outcome").agg(F.count(F.lit(1)).alias("n_requests")))
    total = F.sum("n_requests").over(Window.partitionBy("replica", "hour"))
    return counts.withColumn("share", F.col("n_requests") / total)


def resent_requests(requests: DataFrame) -> DataFrame:
    """Body texts sent more than once, with send count, time span and replicas."""
    per_replica = (requests.where(F.col("body").isNotNull())
                   .groupBy("body", "replica")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("lo"),
                        F.max("received_at").alias("hi")))
    per_body = per_replica.groupBy("body").agg(
        F.sum("n").alias("n_sends"), F.min("lo").alias("first_received"), F.max("hi").alias("last_received"),
        F.count(F.lit(1)).alias("n_replicas"))
    return per_body.where(F.col("n_sends") > 1)


# Reference SQL (DuckDB dialect, over a view named silver_events).
_KEYS = "user_id, event_type, item_id, event_timestamp"

SILVER_REPEAT_KEYS_SQL = (
    f"SELECT {_KEYS}, count(*) AS n_rows, min(processing_timestamp) AS first_processed, "
    f"max(processing_timestamp) AS last_processed FROM silver_events GROUP BY {_KEYS} HAVING count(*) > 1")

SILVER_RUN_HISTORY_SQL = (
    f"WITH k AS (SELECT *, min(processing_timestamp) OVER (PARTITION BY {_KEYS}) AS first_pt FROM silver_events) "
    "SELECT processing_timestamp, count(*) AS n_rows, count(*) FILTER (WHERE processing_timestamp = first_pt) "
    "AS n_new_keys, count(*) - count(*) FILTER (WHERE processing_timestamp = first_pt) AS n_repeats, "
    "min(event_timestamp) AS min_event_time, max(event_timestamp) AS max_event_time FROM k GROUP BY 1")

SILVER_CONSTRAINT_CHECK_SQL = (
    "SELECT *, CASE WHEN user_id IS NULL THEN 'null_user' WHEN event_timestamp IS NULL THEN 'null_event_time' "
    "ELSE 'null_processing_time' END AS problem FROM silver_events "
    "WHERE user_id IS NULL OR event_timestamp IS NULL OR processing_timestamp IS NULL "
    "UNION ALL SELECT user_id, event_type, item_id, event_timestamp, processing_timestamp, 'repeated_row' "
    "FROM (SELECT *, row_number() OVER (PARTITION BY user_id, event_type, item_id, event_timestamp, "
    "processing_timestamp) AS copy FROM silver_events) WHERE copy > 1")

GOLD_OVERCOUNT_SQL = (
    "WITH p AS (SELECT user_id, event_type, count(*) AS reported, "
    "count(DISTINCT (item_id, event_timestamp)) AS d FROM silver_events GROUP BY 1, 2) "
    "SELECT user_id, event_type, reported, d AS distinct_events, reported - d AS excess, "
    "(reported - d) / reported AS excess_share FROM p WHERE reported > d")

RESENT_REQUESTS_SQL = (
    "SELECT body, count(*) AS n_sends, min(received_at) AS first_received, max(received_at) AS last_received, "
    "count(DISTINCT replica) AS n_replicas FROM collect_requests WHERE body IS NOT NULL GROUP BY body "
    "HAVING count(*) > 1")
