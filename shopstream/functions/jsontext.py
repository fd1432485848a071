"""JSON parsing that keeps values as text the way they were sent.

``from_json`` into ``MAP<STRING,STRING>`` keeps strings unquoted, whole numbers as
written and nested values as compact JSON, but renders fractional numbers through a
double (``1.10`` becomes ``1.1``, and large amounts lose digits). :func:`exact_object_map`
therefore takes fractional numbers from a second reading of the line, in which every number
stands in quotes; only rows that have such numbers are read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CORRUPT = "_corrupt_record"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

# How a double is rendered: always with a fraction or an exponent.
_FRACTION = r"^-?[0-9]+[.E]"
# The text up to the next number outside strings, and that number. Each match begins where the last one ended.
_NUMBER = r'''\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def parse_struct(line: Column, schema: str) -> Column:
    """from_json with a corrupt-record field; fields that do not fit their type become null."""
    return F.from_json(line, schema, PARSE_OPTIONS)


def is_json_object(line: Column, parsed: Column) -> Column:
    """True when ``line`` is one JSON object and nothing else.

    Only lines that the struct parse flagged are parsed again. Since parsers stop after
    the first value, the line is also read as the first element of an array whose second
    is the line's own hash: it stands there only when nothing else follows the line's object.
    """
    flagged = parsed.isNull() | parsed[CORRUPT].isNotNull()
    kind = F.schema_of_variant(F.try_parse_json(line))
    an_object = F.when(flagged, F.coalesce(kind.startswith("OBJECT"), F.lit(False))).otherwise(F.lit(True))
    mark = F.xxhash64(line).cast("string")
    second = F.get_json_object(F.concat(F.lit("["), line, F.lit(","), mark, F.lit("]")), "$[1]")
    return an_object & F.coalesce(second == mark, F.lit(False))


def variant_string(v: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _has_fractions(values: Column) -> Column:
    return F.exists(F.map_values(values), lambda v: v.rlike(_FRACTION))


def _numbers_as_text(line: Column, name: str, kind: str) -> Column:
    """Member ``name`` of ``line``, read with every number in quotes."""
    quoted = F.regexp_replace(line, F.lit(_NUMBER), F.lit('$1"$2"'))
    return F.from_json(quoted, f"struct<`{name}`:{kind}>", {"allowSingleQuotes": "false"})[name]


def _written(parsed: Column, texts: Column) -> Column:
    return F.map_zip_with(parsed, texts, lambda k, a, b: F.when(a.rlike(_FRACTION), b).otherwise(a))


def exact_object_map(line: Column, name: str, parsed: Column) -> Column:
    """``parsed``, the object in member ``name`` of ``line``, with fractional numbers as they were written."""
    return F.when(_has_fractions(parsed), _written(parsed, _numbers_as_text(line, name, "map<string,string>"))).otherwise(parsed)


def exact_object_maps(line: Column, name: str, parsed: Column) -> Column:
    """The same for a member that is an array of objects."""
    texts = _numbers_as_text(line, name, "array<map<string,string>>")
    return F.when(F.exists(parsed, _has_fractions), F.zip_with(parsed, texts, _written)).otherwise(parsed)


def whole_number(text: Column) -> Column:
    """Text of a whole number (sent as a number or a digit string) -> BIGINT, else null."""
    return F.when(text.rlike(r"^\s*[-+]?[0-9]+\s*$"), F.trim(text).try_cast("bigint"))


def whole_int(text: Column) -> Column:
    """Text of a whole number -> INT, else null."""
    return F.when(text.rlike(r"^\s*[-+]?[0-9]+\s*$"), F.trim(text).try_cast("int"))


def money(text: Column) -> Column:
    """Text of a JSON number -> exact DECIMAL(18,2); null when not numeric or out of range."""
    return text.try_cast("decimal(18,2)")


def project_once(df, *cols: Column):
    """Select ``cols`` so that filters on them stay above the projection.

    Catalyst pushes a filter beneath a projection by inlining the projected
    expressions into the condition, which would parse each JSON line again for
    every reference. A one-element generator is a boundary filters do not cross,
    so the expressions are evaluated once per row.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))
