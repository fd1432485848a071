"""Dashboard reports over the statistics tables.

A report reads one local day of a statistics table. When the table carries the
stored ``dt`` partition column the day filter prunes partitions; otherwise it
filters on the window start text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shopstream.functions.ratios import bounce_rate, pages_per_session, seconds_per_session
from shopstream.functions.text import keyword_weight
from shopstream.functions.timefmt import day_text_of_param

DEFAULT_DATE = 20260305


def of_day(stats: DataFrame, date: int | str | None = DEFAULT_DATE) -> DataFrame:
    """Rows whose window start falls on the local date (yyyyMMdd; 0 means today)."""
    day = day_text_of_param(date)
    if "dt" in stats.columns:
        stats = stats.filter(F.col("dt") == F.lit(day).cast("date"))
    return stats.filter(F.substring("stt", 1, 10) == F.lit(day))


def _zero_if_null(c: Column, typ: str) -> Column:
    return F.coalesce(c, F.lit(0)).cast(typ)


def daily_gmv(product_stats: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    """Gross merchandise value: the day's summed order_amount, 0 for an empty day."""
    return of_day(product_stats, date).agg(_zero_if_null(F.sum("order_amount"), "decimal(28,2)").alias("gmv"))


def province_amounts(province_stats: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    return (of_day(province_stats, date).groupBy("province_id", "province_name")
            .agg(F.sum("order_amount").cast("decimal(28,2)").alias("order_amount")))


VISITOR_SUMS = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]


def visitors_by_new_flag(visitor_stats: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    return of_day(visitor_stats, date).groupBy("is_new").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in VISITOR_SUMS])


def visitors_by_hour(visitor_stats: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    """Per hour of the window start: uv, pv, bounces, and uv of rows flagged new."""
    return (of_day(visitor_stats, date)
            .groupBy(F.substring("stt", 12, 2).cast("int").alias("hour"))
            .agg(F.sum("uv_ct").cast("bigint").alias("uv_ct"), F.sum("pv_ct").cast("bigint").alias("pv_ct"),
                 F.sum("uj_ct").cast("bigint").alias("uj_ct"),
                 F.sum(F.when(F.col("is_new") == "1", F.col("uv_ct")).otherwise(0)).cast("bigint")
                 .alias("new_uv")))


def daily_pv(visitor_stats: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    """The day's page views and the number of summary rows behind them."""
    return of_day(visitor_stats, date).agg(_zero_if_null(F.sum("pv_ct"), "bigint").alias("pv_ct"),
                                           F.count(F.lit(1)).alias("row_ct"))


def daily_uv(visitor_stats: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    return of_day(visitor_stats, date).agg(_zero_if_null(F.sum("uv_ct"), "bigint").alias("uv_ct"),
                                           F.count(F.lit(1)).alias("row_ct"))


def _hours(spark: SparkSession) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("_h"))


def hourly_traffic(spark: SparkSession, visitor_stats: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    """Exactly 24 rows '00'..'23' of uv, pv and new uv; quiet hours are 0."""
    byh = visitors_by_hour(visitor_stats, date)
    j = _hours(spark).join(byh, F.col("_h") == F.col("hour"), "left")
    return j.select(F.lpad(F.col("_h").cast("string"), 2, "0").alias("hour"),
                    *[_zero_if_null(F.col(c), "bigint").alias(c) for c in ["uv_ct", "pv_ct", "new_uv"]]
                    ).orderBy("hour")


def session_ratios(totals: DataFrame) -> DataFrame:
    """Bounce rate, seconds per session and pages per session from summed measures."""
    return totals.select(
        "*",
        bounce_rate(F.col("uv_ct"), F.col("sv_ct"), F.col("uj_ct")).cast("decimal(10,2)").alias("bounce_rate"),
        seconds_per_session(F.col("dur_sum"), F.col("sv_ct")).cast("decimal(10,1)").alias("seconds_per_session"),
        pages_per_session(F.col("pv_ct"), F.col("sv_ct")).cast("decimal(10,2)").alias("pages_per_session"))


def daily_session_ratios(visitor_stats: DataFrame) -> DataFrame:
    totals = visitor_stats.groupBy(F.to_date(F.substring("stt", 1, 10)).alias("day")).agg(
        *[F.sum(c).alias(c) for c in VISITOR_SUMS])
    return session_ratios(totals).select("day", "bounce_rate", "seconds_per_session", "pages_per_session")


def new_vs_returning(spark: SparkSession, visitor_stats: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    """Five measures (UV, PV and three session ratios) for new and returning visitors."""
    bucket = F.when(F.col("is_new") == "1", F.lit("new")).otherwise(F.lit("old"))
    sums = of_day(visitor_stats, date).groupBy(bucket.alias("bucket")).agg(
        *[F.sum(c).alias(c) for c in VISITOR_SUMS])
    both = spark.createDataFrame([("new",), ("old",)], "bucket string").join(sums, "bucket", "left")
    filled = both.select("bucket", *[_zero_if_null(F.col(c), "bigint").alias(c) for c in VISITOR_SUMS])
    r = session_ratios(filled)
    measures = r.select("bucket", F.inline(F.array(
        *[F.struct(F.lit(name).alias("measure"), expr.cast("decimal(28,2)").alias("value"))
          for name, expr in [("UV", F.col("uv_ct")), ("PV", F.col("pv_ct")),
                             ("BOUNCE_RATE", F.col("bounce_rate")),
                             ("SECONDS_PER_SESSION", F.col("seconds_per_session")),
                             ("PAGES_PER_SESSION", F.col("pages_per_session"))]])))
    return (measures.groupBy("measure").pivot("bucket", ["new", "old"]).agg(F.first("value"))
            .select("measure", F.col("new").cast("decimal(28,2)").alias("new"),
                    F.col("old").cast("decimal(28,2)").alias("old")))


def _top(stats: DataFrame, date, id_col: str, name_col: str, limit: int, with_ct: bool) -> DataFrame:
    aggs = [F.sum("order_amount").cast("decimal(28,2)").alias("order_amount")]
    if with_ct:
        aggs.append(F.sum("order_ct").cast("bigint").alias("order_ct"))
    return (of_day(stats, date).groupBy(id_col, name_col).agg(*aggs)
            .filter(F.col("order_amount") > 0)
            .orderBy(F.col("order_amount").desc(), F.col(id_col).asc_nulls_first(),
                     F.col(name_col).asc_nulls_first())
            .limit(limit))


def top_spu(product_stats: DataFrame, date=DEFAULT_DATE, limit: int = 10) -> DataFrame:
    return _top(product_stats, date, "spu_id", "spu_name", limit, True)


def top_category(product_stats: DataFrame, date=DEFAULT_DATE, limit: int = 4) -> DataFrame:
    return _top(product_stats, date, "category3_id", "category3_name", limit, False)


def top_trademark(product_stats: DataFrame, date=DEFAULT_DATE, limit: int = 20) -> DataFrame:
    return _top(product_stats, date, "tm_id", "tm_name", limit, False)


def top_keywords(keyword_stats: DataFrame, date=DEFAULT_DATE, limit: int = 20,
                 rank_by: str = "ct") -> DataFrame:
    """Keywords with raw count and weighted score; ranked by raw count (or by ``score``)."""
    agg = of_day(keyword_stats, date).groupBy("keyword").agg(
        F.sum("ct").cast("bigint").alias("ct"),
        F.sum(F.col("ct") * keyword_weight(F.col("source"))).cast("bigint").alias("score"))
    return agg.orderBy(F.col(rank_by).desc(), F.col("keyword").asc_nulls_first()).limit(limit)
