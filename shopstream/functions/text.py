"""Keyword splitting and keyword weights."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A word is a maximal run of Han characters, or a maximal run of other Unicode
# letters or digits. Everything else separates words.
WORD_PATTERN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# Sources of keyword statistics and their weight in the word-cloud score.
SOURCE_SEARCH = "SEARCH"
SOURCE_ORDER = "ORDER"
SOURCE_CART = "CART"
SOURCE_CLICK = "CLICK"
KEYWORD_WEIGHTS = {"SEARCH": 10, "ORDER": 3, "CART": 2, "CLICK": 1}


def words(text: Column) -> Column:
    """ARRAY<STRING> of the words of ``text`` after Unicode lower-casing, left to right."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def keyword_weight(source: Column) -> Column:
    expr = None
    for name, weight in KEYWORD_WEIGHTS.items():
        expr = (F.when(source == name, F.lit(weight)) if expr is None
                else expr.when(source == name, F.lit(weight)))
    return expr.otherwise(F.lit(0))
