"""Change-feed operators: validation, rule-table changes, rules in force, routing and audit.

Routing rules form a small configuration table keyed by (source table, operation).
Their history is turned into validity intervals over ``seq`` so that each change
record is routed by the rules in force when it arrived, in one equi-join with a
range condition. The rule history is bounded by the configuration, not by the
feed; Spark's broadcast threshold decides how it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopstream.functions.jsontext import (CORRUPT, exact_object_map, is_json_object,
                                           parse_struct, project_once, variant_string)

CHANGE_SCHEMA = f"struct<table:variant,type:variant,ts:variant,data:map<string,string>,{CORRUPT}:string>"
RULE_COLUMNS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns",
                "sink_pk", "sink_extend"]

SINK_FACT = "kafka"        # rule sink type of fact topics
SINK_DIMENSION = "hbase"   # rule sink type of dimension tables

OPERATIONS = {"c": "create", "u": "update", "d": "delete", "r": "read"}

MIN_SEQ = -(2 ** 63)


def parse_changes(feed: DataFrame) -> DataFrame:
    """Every change record with table, operation, commit time, exact data map and a reject ``reason``."""
    parsed = feed.select("seq", "received_at", "line",
                         parse_struct(F.col("line"), CHANGE_SCHEMA).alias("j"))
    j = F.col("j")
    is_object = F.col("line").isNotNull() & is_json_object(F.col("line"), j)
    # fields of a partial parse of a malformed line are not the record's
    table = F.when(is_object, variant_string(j["table"]))
    op = F.when(is_object, variant_string(j["type"]))
    data = j["data"]
    has_value = F.coalesce(F.exists(F.map_values(data), lambda v: v.isNotNull()), F.lit(False))
    reason = (F.when(F.col("line").isNull(), F.lit("null"))
              .when(~is_object, F.lit("bad_json"))
              .when(table.isNull(), F.lit("no_table"))
              .when(op.isNull(), F.lit("no_type"))
              .when(data.isNull() | ~has_value, F.lit("empty_data")))
    operation = F.when(op == "bootstrap-insert", F.lit("insert")).otherwise(op)
    return project_once(
        parsed,
        F.col("seq"), F.col("received_at"), reason.alias("reason"), table.alias("table_name"),
        operation.alias("operation"), F.col("line"),
        F.when(F.schema_of_variant(j["ts"]) == "BIGINT", F.try_variant_get(j["ts"], "$", "bigint")).alias("commit_ts"),
        F.when(reason.isNull(), exact_object_map(F.col("line"), "data", data)).alias("data"))


def clean_db_changes(feed: DataFrame) -> DataFrame:
    """Kept change records: a JSON object with string table and type and a non-empty payload."""
    return (parse_changes(feed).filter(F.col("reason").isNull())
            .select("seq", "received_at", "table_name", "operation", "data"))


def change_rejects(feed: DataFrame) -> DataFrame:
    """Dropped change records with their seq and the reason."""
    return parse_changes(feed).filter(F.col("reason").isNotNull()).select(
        "seq", "received_at", "table_name", "reason")


# ---------------------------------------------------------------- rules

def unwrap_rule_changes(envelopes: DataFrame) -> DataFrame:
    """Flatten before/after envelopes of the rule table into operation, names and the rule row."""
    op = F.col("op")
    operation = None
    for code, name in OPERATIONS.items():
        operation = (F.when(op == code, F.lit(name)) if operation is None
                     else operation.when(op == code, F.lit(name)))
    image = F.coalesce(F.col("after"), F.col("before"))
    parts = F.split(F.col("topic"), r"\.")
    return envelopes.select(
        "seq", operation.alias("operation"),
        F.get(parts, 1).alias("database"), F.get(parts, 2).alias("table_name"),
        *[image[c].alias(c) for c in RULE_COLUMNS])


def rule_history(initial: DataFrame, envelopes: DataFrame, as_of_seq: int | None = None) -> DataFrame:
    """Validity intervals of every rule version.

    One row per (key, version): the rule columns, ``valid_from`` (exclusive) and
    ``valid_to`` (exclusive, null while current). A record with seq s sees a
    version when valid_from < s < valid_to. Create, update and read put the after
    image under its key; delete ends the before image's key. Repeated envelopes
    are identical rows and count once.
    """
    base = initial.select(*RULE_COLUMNS).distinct().select(
        F.col("source_table").alias("_k_table"), F.col("operate_type").alias("_k_op"),
        F.lit(MIN_SEQ).cast("bigint").alias("valid_from"), F.lit(True).alias("_present"),
        *RULE_COLUMNS)
    ch = envelopes.distinct()
    if as_of_seq is not None:
        ch = ch.filter(F.col("seq") < F.lit(as_of_seq))
    is_delete = F.col("op") == "d"
    key = F.when(is_delete, F.col("before")).otherwise(F.col("after"))
    puts = ch.filter(F.col("op").isin("c", "u", "r", "d")).select(
        key["source_table"].alias("_k_table"), key["operate_type"].alias("_k_op"),
        F.col("seq").alias("valid_from"), (~is_delete).alias("_present"),
        *[F.when(~is_delete, F.col("after")[c]).alias(c) for c in RULE_COLUMNS])
    versions = base.unionByName(puts)
    w = Window.partitionBy("_k_table", "_k_op").orderBy("valid_from")
    return (versions.withColumn("valid_to", F.lead("valid_from").over(w))
            .filter(F.col("_present")).drop("_present"))


def current_rules(initial: DataFrame, envelopes: DataFrame, as_of_seq: int | None = None) -> DataFrame:
    """The rules in force after all (or all earlier than ``as_of_seq``) rule changes."""
    return (rule_history(initial, envelopes, as_of_seq)
            .filter(F.col("valid_to").isNull()).select(*RULE_COLUMNS))


def _rule_match(records: DataFrame, history: DataFrame, how: str) -> DataFrame:
    cond = ((records["table_name"] == history["_k_table"]) & (records["operation"] == history["_k_op"])
            & (records["seq"] > history["valid_from"])
            & (history["valid_to"].isNull() | (records["seq"] < history["valid_to"])))
    return records.join(history, cond, how)


def sink_column_names(sink_columns: Column) -> Column:
    """Comma list of sink columns -> array of names trimmed of white space."""
    return F.transform(F.split(sink_columns, ","), lambda c: F.trim(c))


def route_db_changes(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Route each kept record by the rule in force at its seq.

    Sink type ``kafka`` gives a fact row, ``hbase`` a dimension row; other sink
    types and records without a rule are dropped. ``data`` keeps only the rule's
    sink columns. Carries ``sink_pk`` and ``received_at`` for later stages.
    """
    matched = _rule_match(clean, history, "inner").filter(
        F.col("sink_type").isin(SINK_FACT, SINK_DIMENSION))
    names = sink_column_names(F.col("sink_columns"))
    return matched.select(
        "seq", "received_at", "sink_type", "sink_table", "source_table", "operation",
        F.map_filter("data", lambda k, v: F.array_contains(names, k)).alias("data"),
        "sink_pk")


def routing_audit(parsed: DataFrame, history: DataFrame) -> DataFrame:
    """Outcome counts per table for every change record; counts sum to the input rows."""
    matched = _rule_match(parsed, history, "left")
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("sink_type").isNull() & F.col("_k_table").isNull(), F.lit("no_rule"))
               .when(F.col("sink_type") == SINK_FACT, F.lit("fact"))
               .when(F.col("sink_type") == SINK_DIMENSION, F.lit("dimension"))
               .otherwise(F.lit("unhandled_sink")))
    return (matched.select("table_name", outcome.alias("outcome"))
            .groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("records")))
