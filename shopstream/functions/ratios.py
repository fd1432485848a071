"""Session ratios of the visitor reports, in decimal arithmetic rounded half up."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def bounce_rate(uv_ct: Column, sv_ct: Column, uj_ct: Column) -> Column:
    """uj_ct * 100 / sv_ct to 2 places; 0 when uv_ct or sv_ct is 0."""
    ratio = F.round(_dec(uj_ct) * F.lit(100) / _dec(sv_ct), 2)
    return F.when((F.coalesce(uv_ct, F.lit(0)) == 0) | (F.coalesce(sv_ct, F.lit(0)) == 0),
                  F.lit(0)).otherwise(ratio)


def seconds_per_session(dur_sum: Column, sv_ct: Column) -> Column:
    """dur_sum / sv_ct rounded to whole ms, then / 1000 rounded to 1 place; 0 without sessions."""
    ms = F.round(_dec(dur_sum) / _dec(sv_ct), 0)
    return F.when(F.coalesce(sv_ct, F.lit(0)) == 0, F.lit(0)).otherwise(F.round(ms / F.lit(1000), 1))


def pages_per_session(pv_ct: Column, sv_ct: Column) -> Column:
    """pv_ct / sv_ct to 2 places; 0 without sessions."""
    return F.when(F.coalesce(sv_ct, F.lit(0)) == 0, F.lit(0)).otherwise(
        F.round(_dec(pv_ct) / _dec(sv_ct), 2))
