"""Behaviour-log operators: parsing, validation, the new-visitor repair, the split into
start, page and impression streams, visits, first-seen devices and bounces.

All functions take and return DataFrames; the per-device operators avoid putting a
whole device's history into one task, since one automated device can send a large
share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopstream.functions.jsontext import (CORRUPT, exact_object_map, exact_object_maps, is_json_object, parse_struct, project_once,
                                           variant_string, whole_int, whole_number)
from shopstream.functions.timefmt import local_date

LOG_SCHEMA = (
    "struct<common:struct<mid:variant,uid:string,is_new:string,vc:string,ch:string,ar:string>,"
    "start:map<string,string>,page:map<string,string>,err:map<string,string>,"
    f"displays:array<map<string,string>>,ts:bigint,{CORRUPT}:string>"
)

REASON_NULL = "null"
REASON_BAD_JSON = "bad_json"
REASON_NO_DEVICE = "no_device"
REASON_NO_TIME = "no_time"

PARSED_COLUMNS = ["received_at", "mid", "uid", "is_new", "vc", "ch", "ar", "ts",
                  "start", "page", "err", "displays"]


def parse_events(raw: DataFrame) -> DataFrame:
    """Every raw line with its parsed fields and ``reason`` (null for valid events).

    Keeps ``line`` for tie-breaking by arrival. The first failing check gives the
    reason: null line, not a JSON object, no device id, no integer time.
    """
    parsed = raw.select("received_at", "line", parse_struct(F.col("line"), LOG_SCHEMA).alias("j"))
    j = F.col("j")
    mid = variant_string(j["common"]["mid"])
    reason = (F.when(F.col("line").isNull(), F.lit(REASON_NULL))
              .when(~is_json_object(F.col("line"), j), F.lit(REASON_BAD_JSON))
              .when(mid.isNull() | (mid == ""), F.lit(REASON_NO_DEVICE))
              .when(j["ts"].isNull(), F.lit(REASON_NO_TIME)))
    return project_once(
        parsed,
        F.col("received_at"), F.col("line"), reason.alias("reason"), mid.alias("mid"),
        j["common"]["uid"].alias("uid"), j["common"]["is_new"].alias("is_new"),
        j["common"]["vc"].alias("vc"), j["common"]["ch"].alias("ch"), j["common"]["ar"].alias("ar"),
        j["ts"].alias("ts"), *[exact_object_map(F.col("line"), c, j[c]).alias(c) for c in ["start", "page", "err"]],
        exact_object_maps(F.col("line"), "displays", j["displays"]).alias("displays"))


def valid_events(raw: DataFrame) -> DataFrame:
    """Parsed events of the valid lines, with ``line`` kept for ordering."""
    return parse_events(raw).filter(F.col("reason").isNull()).drop("reason")


def parse_app_log(raw: DataFrame) -> DataFrame:
    """Valid lines as typed nested events (one row per valid input row, repeats kept)."""
    return valid_events(raw).select(*PARSED_COLUMNS)


def log_rejects(raw: DataFrame) -> DataFrame:
    """Invalid lines with their arrival time and the first reason that applies."""
    return parse_events(raw).filter(F.col("reason").isNotNull()).select("received_at", "line", "reason")


def log_reject_summary(raw: DataFrame) -> DataFrame:
    """Rejected lines counted by reason."""
    return log_rejects(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


# ---------------------------------------------------------------- new-visitor repair

def _is_start(start: Column) -> Column:
    return F.coalesce(F.size(start), F.lit(0)) > 0


def _bucket(ts: Column, bucket_ms: int = 60_000) -> Column:
    return ts - F.pmod(ts, F.lit(bucket_ms))


def with_repaired_is_new(events: DataFrame, offset: str = "+08:00", seen: DataFrame | None = None,
                         parts: int | None = None) -> DataFrame:
    """Add ``event_date`` and the repaired ``is_new``; the sent flag moves to ``is_new_sent``.

    A device's first day is the earliest local date of its events, or of those in ``seen``
    where ``events`` are only a part of them. The per-device
    minimum is a partial aggregate (no device's rows gather in one task before the
    shuffle); the join back hashes that narrow table, so the wide events are never sorted,
    and adaptive execution splits skewed devices. ``parts`` sets into how many tasks the
    events are dealt instead, by device and minute, so that the rows of a busy device
    stay spread over many partitions of the result.
    """
    dated = events.withColumn("event_date", local_date(F.col("ts"), offset))
    known = (events if seen is None else seen).select("mid", "ts", local_date(F.col("ts"), offset).alias("_day"))
    if parts is None:
        keys = ["mid"]
        first = known.groupBy("mid").agg(F.min("_day").alias("_first_day"))
    else:
        keys = ["mid", "_b"]
        dated = dated.withColumn("_b", _bucket(F.col("ts"))).repartition(parts, *keys)
        minutes = known.groupBy("mid", _bucket(F.col("ts")).alias("_b")).agg(F.min("_day").alias("_day"))
        first = minutes.select(*keys, F.min("_day").over(Window.partitionBy("mid")).alias("_first_day")).repartition(parts, *keys)
    repaired = F.when((F.col("is_new_sent") == "1") & (F.col("event_date") > F.col("_first_day")),
                      F.lit("0")).otherwise(F.col("is_new_sent"))
    return (dated.withColumnRenamed("is_new", "is_new_sent").join(first.hint("shuffle_hash"), keys, "inner")
            .withColumn("is_new", repaired).drop("_first_day", "_b"))


def repair_is_new(events: DataFrame, offset: str = "+08:00") -> DataFrame:
    """mid, ts, event_date, is_new_sent, is_new for every valid event."""
    return with_repaired_is_new(events, offset).select("mid", "ts", "event_date", "is_new_sent", "is_new")


# ---------------------------------------------------------------- the split

def start_log(events: DataFrame) -> DataFrame:
    """App launch events: ``start`` is an object with at least one key."""
    return events.filter(_is_start(F.col("start"))).select(
        "mid", "ts", "is_new", "vc", "ch", "ar",
        F.col("start")["entry"].alias("entry"),
        whole_number(F.col("start")["loading_time"]).alias("loading_time"),
        (F.coalesce(F.size("displays"), F.lit(0)) > 0).alias("has_displays"))


def page_events(events: DataFrame) -> DataFrame:
    """Every valid event that is not an app launch, with page fields extracted as text."""
    page = F.col("page")
    return (events.filter(~_is_start(F.col("start")))
            .withColumn("page_id", page["page_id"])
            .withColumn("last_page_id", page["last_page_id"])
            .withColumn("item", page["item"])
            .withColumn("item_type", page["item_type"])
            .withColumn("during_time", whole_number(page["during_time"]))
            .withColumn("n_displays", F.when(F.col("displays").isNull(), F.lit(0))
                        .otherwise(F.size("displays")).cast("int")))


PAGE_LOG_COLUMNS = ["mid", "uid", "ts", "is_new", "vc", "ch", "ar", "page_id", "last_page_id",
                    "item", "item_type", "during_time", "n_displays"]


def page_log(events: DataFrame) -> DataFrame:
    return page_events(events).select(*PAGE_LOG_COLUMNS)


#: What visits, bounces and visitor statistics need of a page event.
VISIT_COLUMNS = ["mid", "uid", "ts", "received_at", "line", "is_new", "vc", "ch", "ar", "page_id", "last_page_id", "during_time"]


def is_entry(last_page_id: Column) -> Column:
    """A page opens a visit when no previous page is recorded (absent, JSON null or "")."""
    return last_page_id.isNull() | (last_page_id == "")


def entry_pages(pages: DataFrame) -> DataFrame:
    """Page events that open a visit."""
    return pages.filter(is_entry(F.col("last_page_id")))


def display_rows(pages: DataFrame) -> DataFrame:
    """One row per impression element of a page event, in array order, with parent fields."""
    return (pages.select("page_id", "ts", F.posexplode("displays").alias("_pos", "_d"))
            .select("page_id", "ts", "_pos",
                    F.col("_d")["item"].alias("item"), F.col("_d")["item_type"].alias("item_type"),
                    F.col("_d")["display_type"].alias("display_type"),
                    whole_int(F.col("_d")["order"]).alias("pos_order"),
                    whole_int(F.col("_d")["pos_id"]).alias("pos_id")))


def display_log(pages: DataFrame) -> DataFrame:
    return display_rows(pages).drop("_pos")


def search_phrases(pages: DataFrame) -> DataFrame:
    """The item of product-list pages, unchanged: the text users searched for."""
    return (pages.filter((F.col("page_id") == "good_list") & F.col("item").isNotNull())
            .select("mid", "ts", F.col("item").alias("phrase")))


def split_app_log(events_repaired: DataFrame) -> DataFrame:
    """Start, page and display rows of repaired events as one tagged stream."""
    page = F.col("page")
    starts = events_repaired.filter(_is_start(F.col("start"))).select(
        F.lit("start").alias("stream"), "mid", "is_new", "ts", page["page_id"].alias("page_id"),
        page["item"].alias("item"), page["item_type"].alias("item_type"))
    pages = page_events(events_repaired)
    page_rows = pages.select(F.lit("page").alias("stream"), "mid", "is_new", "ts", "page_id",
                             "item", "item_type")
    displays = display_rows(pages).select(
        F.lit("display").alias("stream"), F.lit(None).cast("string").alias("mid"),
        F.lit(None).cast("string").alias("is_new"), "ts", "page_id", "item", "item_type")
    return starts.unionByName(page_rows).unionByName(displays)


# ---------------------------------------------------------------- visits

_ARRIVAL_ORDER = ["ts", "received_at", "line"]


def _first_per(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per ``keys``, as a partial aggregate.

    ``min`` over a struct is combined map-side, so a device with many rows never
    gathers them in one task.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_first")[c].alias(c) for c in order + payload])


def daily_unique_visits(entries_repaired: DataFrame, offset: str = "+08:00", parts: int | None = None) -> DataFrame:
    """The first visit-opening page of each device on each local day.

    Finding the first page sorts whole rows. ``parts`` sets into how many tasks they are dealt
    for that (else Spark's settings do): first by device and minute, so that a busy device is
    spread over many tasks, then one row of each minute by device and day.
    """
    dated = entries_repaired.withColumn("visit_date", local_date(F.col("ts"), offset))
    day, payload = ["mid", "visit_date"], ["page_id", "is_new", "vc", "ch", "ar", "uid", "during_time"]
    if parts is not None:
        by_minute = dated.withColumn("_b", _bucket(F.col("ts"))).repartition(parts, "mid", "_b")
        dated = _first_per(by_minute, [*day, "_b"], _ARRIVAL_ORDER, payload).repartition(parts, *day)
    return _first_per(dated, day, _ARRIVAL_ORDER, payload)


def first_seen_visits(entries_repaired: DataFrame) -> DataFrame:
    """The first visit-opening page of each device over the whole input (by event time)."""
    return _first_per(entries_repaired, ["mid"], _ARRIVAL_ORDER, ["page_id", "is_new"])


def first_arrivals(entries: DataFrame) -> DataFrame:
    """Each device's first-arriving entry page (arrival order: received_at, then line).

    This is the exact answer a membership filter approximates: a device passes on
    its first arrival and never again. Being exact, it has no false positives.
    """
    return _first_per(entries, ["mid"], ["received_at", "line"], ["ts", "page_id"])


def bounces(pages: DataFrame, within_ms: int = 5000, bucket_ms: int = 60_000, parts: int | None = None) -> DataFrame:
    """Entry pages not followed by another page of the same device within ``within_ms``.

    Per device, pages are ordered by (ts, received_at, line); an entry page bounces
    when the next page is missing or at least ``within_ms`` later. To keep a busy
    device from landing in one task, pages are windowed per (device, time bucket);
    the last page of a bucket looks up the first page of the device's next
    non-empty bucket from a per-bucket summary, whose size per device is bounded
    by the time span over ``bucket_ms``, not by the number of events. ``parts`` sets
    into how many tasks the pages are dealt for sorting (else Spark's settings do).
    """
    ts = F.col("ts")
    bucketed = pages.withColumn("_b", _bucket(ts, bucket_ms))
    dealt = bucketed if parts is None else bucketed.repartition(parts, "mid", "_b")
    in_bucket = Window.partitionBy("mid", "_b").orderBy(*_ARRIVAL_ORDER)
    with_next = dealt.withColumn("_next_ts", F.lead("ts").over(in_bucket))
    firsts = bucketed.groupBy("mid", "_b").agg(F.min("ts").alias("_first_ts"))
    next_bucket = firsts.withColumn(
        "_next_bucket_ts", F.lead("_first_ts").over(Window.partitionBy("mid").orderBy("_b"))
    ).select("mid", "_b", "_next_bucket_ts")
    next_ts = F.coalesce(F.col("_next_ts"), F.col("_next_bucket_ts"))
    return (with_next.filter(is_entry(F.col("last_page_id")))
            .join(next_bucket, ["mid", "_b"], "left")
            .filter(next_ts.isNull() | (next_ts - ts >= F.lit(within_ms)))
            .drop("_b", "_next_ts", "_next_bucket_ts"))


# ---------------------------------------------------------------- behaviour over days

def page_flow(pages: DataFrame) -> DataFrame:
    """Transitions between pages by local day: views, devices and mean dwell time.

    ``from_page`` is null where a visit opens.
    """
    last = F.col("last_page_id")
    return (pages.groupBy(local_date(F.col("ts")).alias("day"), F.when(~is_entry(last), last).alias("from_page"),
                          F.col("page_id").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("mid").alias("devices"),
                 F.avg(F.col("during_time").cast("double")).alias("mean_dwell_ms")))


def visitor_retention(events: DataFrame) -> DataFrame:
    """How many devices of each first day are active again a number of days later.

    Each device is reduced to its set of active days before anything is counted, so a busy
    device weighs no more than the days it was seen on.
    """
    active = events.groupBy("mid").agg(F.collect_set(local_date(F.col("ts"))).alias("days"))
    returns = active.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = (returns.groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("devices")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort", cohort).withColumn("retention", F.col("devices") / F.col("cohort"))


def app_release_health(events: DataFrame) -> DataFrame:
    """Launch times and share of events with an error, by local day and app version."""
    launch = _is_start(F.col("start"))
    failed = F.coalesce(F.size("err"), F.lit(0)) > 0
    timed = events.select(local_date(F.col("ts")).alias("day"), "vc", launch.alias("launch"), failed.alias("failed"),
                          F.when(launch, whole_number(F.col("start")["loading_time"])).alias("ms"))

    def percentile(share: float):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY ms)").cast("bigint")

    return (timed.groupBy("day", "vc")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("launch").alias("launches"),
                 percentile(0.5).alias("p50_ms"), percentile(0.95).alias("p95_ms"),
                 F.count_if("failed").alias("error_events"))
            .withColumn("error_share", F.col("error_events") / F.col("events")))
