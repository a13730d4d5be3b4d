"""Plain-Python statements of the raw-layer rules, used to check the Spark jobs.

They read the exported tables with pyarrow and apply each rule row by row:
slow, but independent of Spark.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

FIELDS = ("user_id", "event_type", "item_id", "timestamp")
_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?)?$")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_doc(text):
    """(ok, value): ok is False when the text is not exactly one JSON value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return json.dumps(v)


def read_bronze(objects: list[dict]) -> list[tuple]:
    out = []
    for o in objects:
        text = o["content"]
        if text is None or text.strip(" \t\n\r") == "":
            continue
        ok, doc = parse_doc(text)
        if ok and isinstance(doc, dict):
            events = [doc]
        elif ok and isinstance(doc, list):
            events = [e for e in doc if isinstance(e, dict)]
        else:
            events = [{}]
        for e in events:
            out.append((o["object_name"], *[value_text(e.get(f)) for f in FIELDS]))
    return out


def parse_time(text):
    """UTC datetime for the accepted spellings, else None."""
    if text is None:
        return None
    m = _TIME.match(text.strip(" \t\n\r\x0b\x0c"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                     int((frac or "0")[:6].ljust(6, "0")), tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def cleaned_keys(objects: list[dict]) -> set[tuple]:
    keys = set()
    for _, u, e, i, t in read_bronze(objects):
        ts = parse_time(t)
        if u is not None and ts is not None:
            keys.add((u, e, i, ts))
    return keys


def outcome(content_type, body) -> str:
    if content_type is not None:
        media = content_type.split(";", 1)[0].strip(" ").lower()
        if media != "application/json" and not re.match(r"^application/.*\+json$", media):
            return "malformed"
    ok, doc = parse_doc(body)
    if not ok or not isinstance(doc, dict):
        return "malformed"
    for f in FIELDS:
        if not isinstance(doc.get(f), str):
            return f"bad_{f}"
    return "accepted"
