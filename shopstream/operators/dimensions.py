"""Dimension tables kept from routed dimension changes, and the lookups that enrich facts.

A dimension is stored in long form, one row per (dim_table, id, column_name) with
the value and the ``seq`` that wrote it. That makes the upsert a plain aggregate
(``max_by(value, seq)``), lets a change leave absent columns alone, and makes a
replay of the same changes a no-op. Wide views per table are built on demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shopstream.operators.cdc import MIN_SEQ, SINK_DIMENSION, sink_column_names

DIM_LONG_COLUMNS = ["dim_table", "id", "column_name", "value", "seq"]


def dimension_changes(routed: DataFrame) -> DataFrame:
    """Routed dimension rows exploded to (dim_table, id, column_name, value, seq).

    The key is data[sink_pk], or data['id'] when the rule has no key column; rows
    whose key is absent or null are skipped. Every operation, delete included, is
    an upsert.
    """
    dims = routed.filter(F.col("sink_type") == SINK_DIMENSION)
    key = F.element_at(F.col("data"), F.coalesce(F.col("sink_pk"), F.lit("id")))
    return (dims.select(F.col("sink_table").alias("dim_table"), key.alias("id"), "seq", "received_at",
                        F.explode("data").alias("column_name", "value"))
            .filter(F.col("id").isNotNull()))


def upsert_dim(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Last write wins per (dim_table, id, column_name); absent columns keep their value.

    ``current`` is a stored long-form state (or None); ``changes`` are long-form
    rows with ``seq``. An explicit null value sets null.
    """
    rows = changes.select(*DIM_LONG_COLUMNS)
    if current is not None:
        rows = current.select(*DIM_LONG_COLUMNS).unionByName(rows)
    return rows.groupBy("dim_table", "id", "column_name").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


def maintain_dim_tables(routed: DataFrame) -> DataFrame:
    """Final long-form state of every dimension table after all routed changes."""
    return upsert_dim(None, dimension_changes(routed))


def dim_table_schemas(initial: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Each dimension table as defined by the first hbase insert rule naming it.

    Rules of the initial table come first (ordered by source table for a stable
    choice), then after images of rule changes in seq order. Columns are the
    trimmed sink column names in list order, all text; the key defaults to ``id``;
    the DDL suffix is kept as given and never run.
    """
    base = initial.select(F.lit(MIN_SEQ).cast("bigint").alias("_order"), "*")
    after = envelopes.filter(F.col("after").isNotNull()).select(
        F.col("seq").alias("_order"), "after.*")
    rules = base.unionByName(after, allowMissingColumns=True).filter(
        (F.col("sink_type") == SINK_DIMENSION) & (F.col("operate_type") == "insert")
        & F.col("sink_table").isNotNull())
    first = rules.groupBy("sink_table").agg(
        F.min_by(F.struct("sink_pk", "sink_columns", "sink_extend"),
                 F.struct("_order", "source_table")).alias("_r"))
    return first.select(
        F.col("sink_table").alias("dim_table"),
        F.coalesce(F.col("_r.sink_pk"), F.lit("id")).alias("pk"),
        sink_column_names(F.col("_r.sink_columns")).alias("columns"),
        F.col("_r.sink_extend").alias("ddl_suffix"))


def lookup_dim(dims: DataFrame, dim_table: str = "dim_sku_info", **equals: str) -> DataFrame:
    """Rows of one dimension whose columns equal the given texts (ANDed); one row per id.

    The matching ids are found first from the equality rows alone, so only those
    ids are gathered into a row map.
    """
    if not equals:
        equals = {"tm_id": "3"}
    table = dims.filter(F.col("dim_table") == dim_table)
    cond = None
    for col, val in equals.items():
        c = (F.col("column_name") == col) & (F.col("value") == F.lit(str(val)))
        cond = c if cond is None else cond | c
    hits = (table.filter(cond).groupBy("id").agg(F.count_distinct("column_name").alias("_n"))
            .filter(F.col("_n") == len(equals)).select("id"))
    return (table.join(hits, "id", "left_semi").groupBy("id")
            .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("row")))


# The dimension columns the order-wide and product tables read, per dimension table.
ENRICHMENT_COLUMNS = {
    "dim_sku_info": ["sku_name", "price", "spu_id", "tm_id", "category3_id"],
    "dim_spu_info": ["spu_name"],
    "dim_base_trademark": ["tm_name"],
    "dim_base_category3": ["name"],
    "dim_base_province": ["name", "area_code", "iso_code", "iso_3166_2"],
    "dim_user_info": ["birthday", "gender"],
}


def dim_wide(dims: DataFrame, dim_table: str, columns: list[str]) -> DataFrame:
    """One row per id of ``dim_table`` with the named columns as text (null when never set)."""
    table = dims.filter(F.col("dim_table") == dim_table)
    return table.groupBy("id").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns])


def enrichment_dims(dims: DataFrame) -> DataFrame:
    """All enrichment dimensions in wide form from one aggregate: (dim_table, id, columns...).

    One shuffle serves every lookup; each dimension is then a filter of it.
    """
    names = sorted({c for cols in ENRICHMENT_COLUMNS.values() for c in cols})
    return (dims.filter(F.col("dim_table").isin(list(ENRICHMENT_COLUMNS)))
            .filter(F.col("column_name").isin(names))
            .groupBy("dim_table", "id")
            .agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in names]))


def _part(wide: DataFrame, dim_table: str) -> DataFrame:
    return wide.filter(F.col("dim_table") == dim_table).select("id", *ENRICHMENT_COLUMNS[dim_table])


def product_dim(dims: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    """SKU attributes with their product family, brand and category names, keyed by sku id text.

    The catalog tables are joined once here, so facts need one join for all
    product attributes.
    """
    wide = enrichment_dims(dims) if wide is None else wide
    sku = _part(wide, "dim_sku_info")
    spu = _part(wide, "dim_spu_info").withColumnRenamed("id", "spu_id")
    tm = _part(wide, "dim_base_trademark").withColumnRenamed("id", "tm_id")
    cat = (_part(wide, "dim_base_category3").withColumnRenamed("id", "category3_id")
           .withColumnRenamed("name", "category3_name"))
    return (sku.join(spu, "spu_id", "left").join(tm, "tm_id", "left").join(cat, "category3_id", "left")
            .select(F.col("id").alias("sku_key"), "sku_name", "price", "spu_id", "tm_id",
                    "category3_id", "spu_name", "tm_name", "category3_name"))


def province_dim(dims: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    wide = enrichment_dims(dims) if wide is None else wide
    return _part(wide, "dim_base_province").withColumnRenamed("id", "province_key")


def user_dim(dims: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    wide = enrichment_dims(dims) if wide is None else wide
    return _part(wide, "dim_user_info").withColumnRenamed("id", "user_key")


def dim_history(routed: DataFrame) -> DataFrame:
    """Every version of every dimension value: (dim_table, id, column_name, value, seq, received_at)."""
    return dimension_changes(routed)


def dim_table_history(routed: DataFrame) -> DataFrame:
    """The versions of every dimension value, each with the change that wrote it and the one that ended it.

    A change that writes the same value again starts no version; null is a value. ``to_seq``
    is null for the current version.
    """
    over_time = Window.partitionBy("dim_table", "id", "column_name").orderBy("seq")
    before = F.lag(F.struct("value")).over(over_time)
    written = dimension_changes(routed).withColumn("_before", before)
    versions = written.filter(F.col("_before").isNull() | ~F.col("value").eqNullSafe(F.col("_before.value")))
    return versions.select("dim_table", "id", "column_name", "value", F.col("seq").alias("from_seq"),
                           F.lead("seq").over(over_time).alias("to_seq"), "received_at")


def as_of_values(probes: DataFrame, versions: DataFrame, key_cols: list[str],
                 bucket_col: str = "_bucket") -> DataFrame:
    """For each probe row, the value of the latest version with a smaller ``seq`` and the same key.

    ``probes`` has ``key_cols``, ``seq``, ``_probe`` (a deterministic row key) and ``bucket_col``;
    ``versions`` has ``key_cols``, ``seq``, ``value`` and ``bucket_col``, where the
    bucket is non-decreasing in seq (an arrival-time bucket). The as-of lookup
    runs per (key, bucket), so a hot key is split over buckets; a probe with no
    earlier version in its bucket takes the last version of the nearest earlier
    bucket from a per-bucket summary, bounded by the number of buckets per key.
    """
    p = probes.select(*key_cols, bucket_col, "seq", "_probe", F.lit(None).cast("string").alias("value"),
                      F.lit(False).alias("_is_version"))
    probe_type = probes.schema["_probe"].dataType
    v = versions.select(*key_cols, bucket_col, "seq", F.lit(None).cast(probe_type).alias("_probe"),
                        "value", F.lit(True).alias("_is_version"))
    both = p.unionByName(v)
    w = (Window.partitionBy(*key_cols, bucket_col).orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.last(F.when(F.col("_is_version"), F.struct(F.col("value").alias("v"))), ignorenulls=True)
    in_bucket = (both.withColumn("_hit", latest.over(w)).filter(~F.col("_is_version"))
                 .select(*key_cols, bucket_col, "_probe", "_hit"))
    summary = versions.groupBy(*key_cols, bucket_col).agg(F.max_by("value", "seq").alias("_last"))
    probe_buckets = probes.select(*key_cols, bucket_col).distinct()
    marks = (probe_buckets.select(*key_cols, bucket_col, F.lit(None).cast("string").alias("_last"),
                                  F.lit(False).alias("_has"))
             .unionByName(summary.withColumn("_has", F.lit(True))))
    wb = (Window.partitionBy(*key_cols).orderBy(F.col(bucket_col), F.col("_has").asc())
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = (marks.withColumn("_carry", F.last(F.when(F.col("_has"), F.struct(F.col("_last").alias("v"))),
                                                  ignorenulls=True).over(wb))
               .filter(~F.col("_has")).select(*key_cols, bucket_col, "_carry"))
    # a bucket's own summary sorts after its probe mark, so only earlier buckets are carried in
    out = in_bucket.join(carried, key_cols + [bucket_col], "left")
    return out.select(*key_cols, "_probe",
                      F.when(F.col("_hit").isNotNull(), F.col("_hit.v")).otherwise(F.col("_carry.v")).alias("value"),
                      (F.col("_hit").isNotNull() | F.col("_carry").isNotNull()).alias("_found"))
