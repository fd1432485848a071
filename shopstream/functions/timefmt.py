"""Business-time expressions.

Business time is local wall-clock time at a fixed UTC offset (UTC+8 by default).
Everything here is plain arithmetic on epoch milliseconds or explicit offsets, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

LOCAL_OFFSET = "+08:00"           # business time zone of the shop
LOCAL_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"



def offset_ms(offset: str = LOCAL_OFFSET) -> int:
    """'+08:00' -> 28800000."""
    sign = -1 if offset.startswith("-") else 1
    hh, mm = offset.lstrip("+-").split(":")
    return sign * (int(hh) * 3600 + int(mm) * 60) * 1000


def local_wall(ms: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Epoch milliseconds -> TIMESTAMP_NTZ holding the local wall-clock time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", ms + F.lit(offset_ms(offset)), epoch)


def local_text(ms: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Epoch milliseconds -> 'yyyy-MM-dd HH:mm:ss' local text."""
    return F.date_format(local_wall(ms, offset), TEXT_FORMAT)


def local_date(ms: Column, offset: str = LOCAL_OFFSET) -> Column:
    """Epoch milliseconds -> local calendar DATE."""
    return F.date_from_unix_date(F.floor((ms + F.lit(offset_ms(offset))) / F.lit(DAY_MS)).cast("int"))


def parse_local(text: Column, offset: str = LOCAL_OFFSET) -> Column:
    """'yyyy-MM-dd HH:mm:ss' local text -> TIMESTAMP instant; null when unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit(" " + offset)), F.lit(TEXT_FORMAT + " XXX"))


def parse_local_ms(text: Column, offset: str = LOCAL_OFFSET) -> Column:
    """'yyyy-MM-dd HH:mm:ss' local text -> epoch milliseconds; null when unreadable."""
    return F.unix_millis(parse_local(text, offset))


def window_start_ms(ms: Column, size_ms: int, offset: str = LOCAL_OFFSET) -> Column:
    """Start of the tumbling window holding ``ms``.

    Windows are aligned to local midnight, which for sizes dividing the offset
    (such as 10 s) is the same as alignment to epoch multiples of the size.
    """
    origin = (-offset_ms(offset)) % size_ms
    return ms - F.pmod(ms - F.lit(origin), F.lit(size_ms))


def with_window_text(df, start_ms_col: str, size_ms: int, offset: str = LOCAL_OFFSET):
    """Add ``stt`` and ``edt`` local texts for a window start column in epoch ms."""
    start = F.col(start_ms_col)
    return df.withColumn("stt", local_text(start, offset)).withColumn(
        "edt", local_text(start + F.lit(size_ms), offset))


def duration_ms(size: str | int) -> int:
    """'10 seconds', '1 day', '5s', '30 minutes' or a millisecond count -> milliseconds."""
    if isinstance(size, int):
        return size
    s = size.strip().lower()
    units = {"ms": 1, "millisecond": 1, "milliseconds": 1, "s": 1000, "sec": 1000, "second": 1000,
             "seconds": 1000, "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
             "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000, "d": DAY_MS, "day": DAY_MS,
             "days": DAY_MS}
    num = "".join(ch for ch in s if ch.isdigit() or ch in ".-")
    unit = s[len(num):].strip() if s.startswith(num) else s.split()[-1]
    return int(float(num) * units[unit or "ms"])


def day_text_of_param(date: int | str | None, offset: str = LOCAL_OFFSET) -> str:
    """Report date parameter yyyyMMdd -> 'yyyy-MM-dd'; 0 or None means today at the offset."""
    import datetime as _dt
    if date in (None, 0, "0", ""):
        tz = _dt.timezone(_dt.timedelta(milliseconds=offset_ms(offset)))
        return _dt.datetime.now(tz).strftime("%Y-%m-%d")
    s = str(date)
    return f"{s[0:4]}-{s[4:6]}-{s[6:8]}"
