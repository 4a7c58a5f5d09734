"""Web captures that a server answered with "not modified", resolved to full responses.

A revisit record holds headers but no body.  It is joined as of its time to the latest
earlier full response of the same canonical address.  If their validators agree, the body
of that response stands for the revisit, with the headers that such an answer may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syllabus.operators.scan import CHUNK_ROWS, fill_forward

# Headers that an answer 304 may carry to update the stored response (RFC 9110, 15.4.5).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """An address without scheme, fragment, default port, tracking marks and last slash."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    rest = F.regexp_replace(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*", "")
    rest = F.regexp_replace(rest, r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""),
                    F.regexp_replace(rest, r"[?&]$|/$|/[?&]$", ""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header; names compare without case."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """What each revisit stands for, one row for each revisit record.

    ``records`` has ``record_id``, ``url``, ``fetched_at`` (timestamp), ``kind``
    (``response`` or ``revisit``), ``status`` and ``headers``, an array of ``name`` and
    ``value``; other columns are ignored.  Full responses have status 200.  Of several at
    the same time the largest ``record_id`` counts, and one at the very time of a revisit
    is not earlier.  ``outcome`` is ``resolved``, ``changed`` (validators differ or are
    missing) or ``unknown`` (no earlier response, or no address or time);
    ``response_id`` and the merged ``headers`` are NULL unless resolved.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("address"), "kind", "status",
        (F.unix_micros("fetched_at") * 2).alias("moment"),
        F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>"))
        .alias("headers"))
    revisits = rows.filter("kind = 'revisit'")
    timed = "address is not null and moment is not null"
    found = (rows.filter("kind = 'response' and status = 200").filter(timed)
             .groupBy("address", (F.col("moment") + 1).alias("moment"))
             .agg(F.max_by(F.struct("record_id", "headers"), "record_id").alias("full")))
    asked = revisits.filter(timed).select(
        "address", "moment", F.lit(None).cast(found.schema["full"].dataType).alias("full"),
        F.struct("record_id", "headers").alias("again"))
    line = found.select("address", "moment", "full", F.lit(None).cast(
        asked.schema["again"].dataType).alias("again")).unionByName(asked)
    joined = fill_forward(line, ["address"], "moment", ["full"], chunk_rows).filter(
        "again is not null").select("address", "again", F.col("full_filled").alias("full"))

    old, new = F.col("full.headers"), F.col("again.headers")
    tag = [F.regexp_replace(header(h, "etag"), "^W/", "") for h in (old, new)]
    date = [header(h, "last-modified") for h in (old, new)]
    agrees = F.coalesce(F.when(tag[1].isNotNull(), tag[0] == tag[1]).otherwise(date[0] == date[1]),
                        F.lit(False))
    sent = F.filter(new, lambda h: F.lower(h["name"]).isin(*PERMITTED))
    names = F.transform(sent, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter(old, lambda h: ~F.coalesce(
        F.array_contains(names, F.lower(h["name"])), F.lit(False))), sent)
    known = F.col("full").isNotNull()
    resolved = joined.select(
        F.col("again.record_id").alias("record_id"), "address",
        F.when(~known, "unknown").when(agrees, "resolved").otherwise("changed").alias("outcome"),
        F.when(known & agrees, F.col("full.record_id")).alias("response_id"),
        F.when(known & agrees, merged).alias("headers"))
    untimed = revisits.filter(f"not ({timed})").select(
        "record_id", "address", F.lit("unknown").alias("outcome"),
        F.lit(None).cast(records.schema["record_id"].dataType).alias("response_id"),
        F.lit(None).cast(rows.schema["headers"].dataType).alias("headers"))
    return resolved.unionByName(untimed)
