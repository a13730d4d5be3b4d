"""Raw layer: reading events out of raw objects, and landing new objects.

The raw bucket is kept as a table with one row per object (its name, write
time, content type and text), so that many events share one file instead of
one tiny file per event.  ``read_bronze`` turns objects into events with the
declared four-string schema, never inferring one.  ``read_bronze_files`` and
``land_json_files`` serve the other layout, a folder of JSON Lines files.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.documents import is_blank, json_document, opens_with, value_text, variant_kind
from ..schema import BRONZE_EVENT_SCHEMA, CONTRACT_FIELDS
from .tables import qualify


# One JSON object whose members are all strings without escapes, as producers mostly write events.
_MEMBER = r'"[^"\\\x00-\x1F]*+": ?"[^"\\\x00-\x1F]*+"'
PLAIN_EVENT = rf"\A\{{{_MEMBER}(?:, ?{_MEMBER}){{0,15}}\}}\z"


def _event(doc: Column, text: Column) -> Column:
    return F.struct(doc.alias("doc"), text.alias("text"))


def _events_from(content: Column, doc: Column) -> Column:
    """Array of event objects, parsed and as text, in one object's text, given its parsed document.

    An object gives itself; an array gives its elements that are objects;
    blank text gives nothing; text that is not exactly one JSON value, or a
    bare scalar, gives a single unreadable (NULL) event.
    """
    no_text = F.lit(None).cast("string")
    unreadable = F.array(_event(F.try_parse_json(no_text), no_text))
    elements = F.arrays_zip(F.try_variant_get(doc, "$", "array<variant>").alias("doc"),
                            F.coalesce(F.from_json(content, "array<string>"), F.array().cast("array<string>")).alias("text"))
    return (F.when(is_blank(content) | content.isNull(), F.filter(unreadable, lambda e: F.lit(False)))
            .when(doc.isNotNull() & opens_with(content, "{"), F.array(_event(doc, content)))
            .when(doc.isNotNull() & opens_with(content, "["), F.filter(elements, lambda e: variant_kind(e["doc"]) == "OBJECT"))
            .otherwise(unreadable))


def read_bronze(objects: DataFrame, keep: tuple[str, ...] = ("object_name",),
                with_position: bool = False, with_readable: bool = False, keep_empty: bool = False,
                fields: tuple[str, ...] = CONTRACT_FIELDS) -> DataFrame:
    """One row per event in the raw objects, fields as nullable strings.

    String values are decoded; numbers, booleans, objects and arrays become
    their JSON text; null or a missing key is NULL.  Key names match exactly
    and a repeated key keeps its last value.  ``keep`` names object columns
    to carry along; ``with_position`` adds the event's index in its object and
    ``with_readable`` whether the object's text was valid JSON.  With
    ``keep_empty`` an object that yields no event keeps one row whose
    ``position`` is NULL.  ``fields`` names the keys to read.

    Each object's text is parsed once, in its own projection; the events are
    then exploded and each field's value read once.  Plain events, which need
    no look at the types of their values, are read in one go.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    plain = F.col("content").rlike(PLAIN_EVENT)
    parsed = objects.select(*keep, F.col("content").alias("_content"),
                            F.when(plain, F.from_json("content", schema)).alias("_plain"),
                            F.when(~plain, json_document(F.col("content"))).alias("_doc"))
    exploded = parsed.select(
        *keep, "_plain", (F.posexplode_outer if keep_empty else F.posexplode)(_events_from(F.col("_content"), F.col("_doc")))
        .alias("position", "_event"),
        *([(F.col("_plain").isNotNull() | F.col("_doc").isNotNull()).alias("readable")] if with_readable else []))
    values = exploded.select(
        *keep, "_plain", "position", *(["readable"] if with_readable else []), F.col("_event.text").alias("_text"),
        *[F.try_variant_get(F.col("_event.doc"), f"$.{f}", "variant").alias(f"_v_{f}") for f in fields])
    extra = ["position"] if with_position or keep_empty else []
    extra += ["readable"] if with_readable else []
    written = F.from_json("_text", schema)
    texts = F.struct(*[F.when(F.col("_plain").isNotNull(), F.col("_plain")[f])
                       .otherwise(value_text(F.col(f"_v_{f}"), written[f])).alias(f) for f in fields])
    # A filter on a field would be moved below a plain projection, and read the field's value a second time there.
    return values.select(*keep, *extra, F.inline(F.array(texts)))


def record_fields(objects: DataFrame) -> DataFrame:
    """The keys of every JSON object in the raw objects, each with the JSON type of its value.

    A declared field that an object lacks has the type ``absent``.  Keys match
    exactly, a repeated one has its last value, and keys of nested objects play no part.
    """
    records = objects.select("written_at", F.explode(_events_from(F.col("content"), json_document(F.col("content")))).alias("event"))
    members = F.map_entries(F.try_variant_get("event.doc", "$", "map<string,variant>"))
    present = F.transform(members, lambda m: F.struct(m["key"].alias("field"), variant_kind(m["value"]).alias("kind")))
    keys = F.transform(members, lambda m: m["key"])
    absent = [F.when(~F.array_contains(keys, f), F.struct(F.lit(f).alias("field"), F.lit("ABSENT").alias("kind")))
              for f in CONTRACT_FIELDS]
    fields = (records.where(F.col("event.doc").isNotNull())
              .select("written_at", F.explode(F.concat(present, F.array_compact(F.array(*absent)))).alias("member")))
    named = F.col("member.kind").isin("STRING", "BOOLEAN", "OBJECT", "ARRAY", "NULL", "ABSENT")
    return fields.select("written_at", "member.field", F.when(named, F.lower("member.kind")).otherwise("number").alias("json_type"))


def _user_of(event: Column) -> Column:
    return value_text(F.try_variant_get(event["doc"], "$.user_id", "variant"),
                      F.from_json(event["text"], BRONZE_EVENT_SCHEMA)["user_id"])


def _named_in(text: Column, users: list[str]) -> Column:
    """Whether a text holds one of the ids between double quotes."""
    return reduce(or_, [F.contains(text, F.lit(f'"{u}"')) for u in users], F.lit(False))


def users_named(content: Column, users: list[str]) -> Column:
    """Those of ``users`` that an object's text concerns: as the user of an event, or anywhere between double quotes.

    Only texts that could hold such a user in another spelling are parsed:
    with an escaped character, or with a ``user_id`` that is no string.
    """
    respelled = F.contains(content, F.lit("\\")) | content.rlike(r'"user_id"\s*:\s*[^"\s]')
    of_events = F.when(respelled, F.transform(_events_from(content, json_document(content)), _user_of))
    return F.array_compact(F.array(*[
        F.when(F.contains(content, F.lit(f'"{u}"')) | F.coalesce(F.exists(of_events, lambda e: e.eqNullSafe(F.lit(u))), F.lit(False)),
               F.lit(u)) for u in users]).cast("array<string>"))


def events_without(content: Column, users: list[str]) -> Column:
    """An object's text with only the events that name none of ``users``; NULL if none is left."""
    def others(event: Column) -> Column:
        return (event["text"].isNotNull() & ~_named_in(event["text"], users)
                & ~F.coalesce(_user_of(event).isin(users), F.lit(False)))

    rest = F.transform(F.filter(_events_from(content, json_document(content)), others), lambda e: e["text"])
    return F.when(F.size(rest) > 0, F.concat(F.lit("["), F.array_join(rest, ","), F.lit("]")))


def read_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events from a folder of JSON Lines files (``*.json`` only).

    Uses Spark's JSON reader with the declared schema; a malformed line
    becomes an all-NULL row.  The file name is kept as ``object_name``.
    """
    df = (spark.read.schema(BRONZE_EVENT_SCHEMA)
          .option("pathGlobFilter", "*.json")
          .option("mode", "PERMISSIVE")
          .json(folder))
    return df.select(F.col("_metadata.file_name").alias("object_name"), *CONTRACT_FIELDS)


def json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the folder's ``*.json`` files as a raw object, for ``read_bronze``.

    So one event per file and many events per file read alike, and an
    unreadable line is one unreadable object.  Other files and subfolders
    play no part.
    """
    def depth(path: Column) -> Column:
        return F.size(F.split(F.regexp_replace(path, "^[^/]*:/*|^/+", ""), "/"))

    # A recursive listing takes subfolders for no partitions; their files then go by their depth.
    files = spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", True)
    lines = files.text(folder).select(
        F.col("_metadata.file_name").alias("object_name"), F.col("value").alias("content"),
        F.col("_metadata.file_path").alias("_path"))
    return lines.where(depth(F.col("_path")) == depth(F.lit(qualify(spark, folder))) + 1).drop("_path")


def land_json_files(events: DataFrame, folder: str) -> None:
    """Append events to a folder as JSON Lines, keys in contract order."""
    events.select(*CONTRACT_FIELDS).write.mode("append").json(folder)
