"""The warehouse layers built from the raw tables under one root folder.

:class:`Warehouse` builds each layer at most once per job. A layer that several
later stages read (parsed events, routed change records, dimensions, order-wide
rows) is written once to the shared checkpoint folder and read back, the way the
layers of a streaming deployment exchange data through stored topics, instead of
re-scanning and re-parsing the raw feeds for every consumer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.functions.timefmt import DAY_MS, parse_local, parse_local_ms
from shopstream.operators import cdc, clickstream as cs, dimensions as dm, orders as od, stats as st
from shopstream.operators.keywords import explode_keywords, product_keyword_stats, search_keyword_stats
from shopstream.session import materialize
from shopstream.sources import tables as tb

PAGES_PER_TASK = 50_000      # page events that one task sorts to find first visits or bounces
DIRECT_PARTS = 200           # up to so many partitions, Spark writes a shuffle without holding a task's rows in memory
MOST_PAGES_PER_TASK = 4 * PAGES_PER_TASK   # allowed in a task before there are more partitions than that


class Warehouse:
    """Lazily built layers of one job over the raw tables in ``root``.

    ``store_shared`` (default True) stores layers read by several stages; turn it
    off to keep one fully lazy plan. ``received_before`` (local time) leaves out raw
    rows that arrived later.
    """

    def __init__(self, spark: SparkSession, root: str, store_shared: bool = True,
                 as_of: str = od.DEFAULT_AS_OF, received_before: str | None = None):
        self.spark, self.root, self.store_shared, self.as_of = spark, root, store_shared, as_of
        self.received_before = received_before

    def _arrived(self, raw: DataFrame) -> DataFrame:
        return raw if self.received_before is None else raw.filter(F.col("received_at") < parse_local(F.lit(self.received_before)))

    def _shared(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.store_shared else df

    # behaviour log
    @cached_property
    def events(self) -> DataFrame:
        """Valid parsed events; stored, since the new-visitor repair reads them twice."""
        return self._shared(cs.valid_events(self._arrived(tb.app_log(self.spark, self.root))))

    @cached_property
    def pages(self) -> DataFrame:
        """Page events with is_new as sent; stored, since clicks and impressions both read them."""
        if "events" in self.__dict__:
            return cs.page_events(self.events)
        return self._shared(cs.page_events(cs.valid_events(self._arrived(tb.app_log(self.spark, self.root)))))

    @cached_property
    def repaired_pages(self) -> DataFrame:
        """Page events with is_new repaired; cut to a few columns first, so that joins and sorts hold little."""
        pages = cs.page_events(self.events).select(*cs.VISIT_COLUMNS)
        return self._shared(cs.with_repaired_is_new(pages, seen=self.events, parts=self.page_parts))

    @cached_property
    def page_parts(self) -> int | None:
        """Into how many tasks pages are dealt, so that no task holds more of them as the log grows.

        The lines of the log stand for its pages: there are at least as many, and counting them parses none.
        """
        if not self.store_shared:
            return None
        lines = self._arrived(tb.app_log(self.spark, self.root)).count()
        return max(min(lines // PAGES_PER_TASK + 1, DIRECT_PARTS), lines // MOST_PAGES_PER_TASK + 1)

    @cached_property
    def unique_visits(self) -> DataFrame:
        return cs.daily_unique_visits(cs.entry_pages(self.repaired_pages), parts=self.page_parts)

    def bounce_rows(self, within_ms: int = 5000) -> DataFrame:
        return cs.bounces(self.repaired_pages, within_ms, parts=self.page_parts)

    # change feed
    @cached_property
    def rule_history(self) -> DataFrame:
        return cdc.rule_history(tb.table_process(self.spark, self.root), tb.rule_changes(self.spark, self.root))

    @cached_property
    def routed(self) -> DataFrame:
        clean = cdc.clean_db_changes(self._arrived(tb.change_feed(self.spark, self.root)))
        return self._shared(cdc.route_db_changes(clean, self.rule_history))

    @cached_property
    def dims(self) -> DataFrame:
        return self._shared(dm.maintain_dim_tables(self.routed))

    @cached_property
    def order_pairs(self) -> DataFrame:
        return od.order_detail_pairs(od.order_facts(self.routed), od.detail_facts(self.routed))

    @cached_property
    def order_wide_rows(self) -> DataFrame:
        return self._shared(od.order_wide_rows(self.order_pairs, self.dims, self.as_of))

    @cached_property
    def payment_wide_rows(self) -> DataFrame:
        return od.payment_wide_rows(od.payment_facts(self.routed), self.order_wide_rows)

    # statistics
    @cached_property
    def visitor_measures(self) -> DataFrame:
        return st.visitor_measures(self.repaired_pages, self.unique_visits, self.bounce_rows())

    def visitor_stats(self, size_ms: int = st.TEN_SECONDS_MS) -> DataFrame:
        return st.visitor_stats(self.visitor_measures, size_ms)

    @cached_property
    def product_measures(self) -> DataFrame:
        p, r = self.pages, self.routed
        return st.product_measures(
            st.click_measures(p), st.display_measures(cs.display_rows(p)), st.favor_measures(r),
            st.cart_measures(r), st.refund_measures(r), st.comment_measures(r),
            st.order_measures(self.order_wide_rows), st.payment_measures(self.payment_wide_rows))

    def product_stats(self, size_ms: int = st.TEN_SECONDS_MS) -> DataFrame:
        return st.product_stats(self.product_measures, self.dims, size_ms)

    def province_stats(self, size_ms: int = st.TEN_SECONDS_MS) -> DataFrame:
        return st.province_stats(self.order_wide_rows, size_ms)

    @cached_property
    def search_keyword_rows(self) -> DataFrame:
        return explode_keywords(cs.search_phrases(self.pages))

    def keyword_stats(self) -> DataFrame:
        """Search keyword statistics and product keyword rows: the keyword statistics table."""
        return (search_keyword_stats(self.search_keyword_rows)
                .unionByName(product_keyword_stats(self.product_stats())))

    def statistics(self, day: str | None = None) -> dict[str, DataFrame]:
        """The four statistics tables by name, of all days or computed for one local day only."""
        def of_day(rows: DataFrame, ms: str) -> DataFrame:
            start = parse_local_ms(F.lit(f"{day} 00:00:00"))
            return rows if day is None else rows.filter((F.col(ms) >= start) & (F.col(ms) < start + DAY_MS))

        return {"visitor_stats": st.visitor_stats(of_day(self.visitor_measures, "_ms")),
                "product_stats": st.product_stats(of_day(self.product_measures, "_ms"), self.dims),
                "province_stats": st.province_stats(of_day(self.order_wide_rows, "create_ms")),
                "search_keyword_stats": search_keyword_stats(of_day(self.search_keyword_rows, "ts"))}


# Single-consumer shortcuts: one lazy plan, nothing stored.

def events(spark: SparkSession, root: str) -> DataFrame:
    return cs.valid_events(tb.app_log(spark, root))


def pages(spark: SparkSession, root: str) -> DataFrame:
    return cs.page_events(events(spark, root))


def repaired_events(spark: SparkSession, root: str) -> DataFrame:
    return cs.with_repaired_is_new(events(spark, root))


def repaired_pages(spark: SparkSession, root: str) -> DataFrame:
    return cs.page_events(repaired_events(spark, root))


def rule_history(spark: SparkSession, root: str) -> DataFrame:
    return cdc.rule_history(tb.table_process(spark, root), tb.rule_changes(spark, root))


def routed(spark: SparkSession, root: str) -> DataFrame:
    clean = cdc.clean_db_changes(tb.change_feed(spark, root))
    return cdc.route_db_changes(clean, rule_history(spark, root))
