"""Column-level functions used across the workforce and commerce jobs.

Every function here builds a ``Column`` from built-in Spark expressions, so it
stays inside whole-stage code generation and never runs Python per row.
Parsers come in two flavours: *strict* ones fail the job on text that does not
parse (whatever the session's ANSI setting), *lenient* ones fall back to a
default.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_DAY = 86_400_000_000

# Text layout of operational timestamps; a date alone means midnight.
TIMESTAMP_LAYOUT = "yyyy-MM-dd HH:mm:ss"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail_unparsed(raw: Column, parsed: Column, what: str) -> Column:
    """``parsed``, or a job failure naming the raw text when it did not parse."""
    message = F.concat(F.lit(f"cannot parse {what}: '"), raw, F.lit("'"))
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message)))


def run_clock(value) -> Column:
    """A timestamp literal without zone for a run time given as ``datetime`` or text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_diff_days(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end``; negative when ``start`` is later."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def integer_divide(numerator: ColumnOrName, denominator: int) -> Column:
    """Integer quotient truncated toward zero, as ``BIGINT``: -400 div 365 is -1."""
    return F.call_function("div", _col(numerator).cast("bigint"), F.lit(denominator).cast("bigint"))


def whole_years(days: ColumnOrName, days_per_year: int = 365) -> Column:
    """Whole ``days_per_year``-day years in a day count, truncated toward zero."""
    return integer_divide(days, days_per_year)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``(current - previous) / previous * 100`` as a double; null when previous is 0."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.try_divide(cur - prev, F.when(prev != 0, prev)) * F.lit(100.0)


def ntz_epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zoneless timestamp.

    Built from the date and time-of-day parts, so the session time zone and its
    daylight-saving gaps never enter the arithmetic.
    """
    c = _col(ts)
    day_micros = F.unix_date(F.to_date(c)).cast("bigint") * F.lit(MICROS_PER_DAY)
    clock_micros = (
        F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    )
    return day_micros + clock_micros


def floor_divide(numerator: Column, denominator: int) -> Column:
    """Integer division rounding toward negative infinity, exact for ``BIGINT``."""
    return integer_divide(numerator - F.pmod(numerator, F.lit(denominator).cast("bigint")), denominator)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days of elapsed time from ``start`` to ``end``, floored; may be negative.

    23:00 to 01:00 the next day gives 0; the reverse gives -1.
    """
    diff = ntz_epoch_micros(end) - ntz_epoch_micros(start)
    return floor_divide(diff, MICROS_PER_DAY)


def event_time(ts: ColumnOrName) -> Column:
    """A zoneless timestamp as the UTC instant with the same wall-clock reading.

    Streaming watermarks need a ``TIMESTAMP`` column; this keeps day boundaries
    zoneless whatever the session time zone.
    """
    return F.timestamp_micros(ntz_epoch_micros(ts))


def parse_timestamp(text: ColumnOrName, layout: str | None = None) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) text.

    A ``layout`` of fixed width, such as ``dd/MM/yyyy HH:mm:ss``, replaces the usual one;
    its date part alone means midnight too.

    The empty string and null give null; any other text fails the job. The
    length picks the layout and the strict datetime parser checks every
    character, so no regular expression runs per value. The value is parsed
    straight to a zoneless timestamp, so no time zone is involved.
    """
    raw = F.nullif(_col(text), F.lit(""))
    if layout:
        day = layout.split(" ")[0]
        parsed = F.when(F.length(raw) == len(day), F.to_timestamp_ntz(raw, F.lit(day))).when(
            F.length(raw) == len(layout), F.to_timestamp_ntz(raw, F.lit(layout))
        )
        return _fail_unparsed(raw, parsed, "timestamp")
    layout = F.lit(TIMESTAMP_LAYOUT)
    parsed = F.when(
        F.length(raw) == len("yyyy-MM-dd"), F.to_timestamp_ntz(F.concat(raw, F.lit(" 00:00:00")), layout)
    ).when(F.length(raw) == len("yyyy-MM-dd HH:mm:ss"), F.to_timestamp_ntz(raw, layout))
    return _fail_unparsed(raw, parsed, "timestamp")


def strict_number(text: ColumnOrName, precision: int = 18, scale: int = 3) -> Column:
    """Parse text as an exact decimal, rounding extra places half up.

    The empty string and null give null; text that is not a number fails the job.
    """
    raw = F.nullif(_col(text), F.lit(""))
    return _fail_unparsed(raw, raw.try_cast(f"decimal({precision},{scale})"), "number")


def strict_bigint(text: ColumnOrName) -> Column:
    """Parse text as a ``BIGINT`` id; blank gives null and anything else fails the job."""
    raw = F.nullif(_col(text).cast("string"), F.lit(""))
    return _fail_unparsed(raw, raw.try_cast("bigint"), "integer")


def lenient_int(value: ColumnOrName) -> Column:
    """Read a number and truncate it toward zero; bad, blank or missing text gives 0."""
    as_decimal = _col(value).cast("string").try_cast("decimal(38,9)")
    return F.coalesce(as_decimal.try_cast("bigint"), F.lit(0).cast("bigint"))


def nullable_string(value: ColumnOrName) -> Column:
    """Cast to text; null stays null and text stays exactly as it is."""
    return _col(value).cast("string")


def fill_zero(value: ColumnOrName, zero: Column | int = 0) -> Column:
    """Replace a missing count, duration or amount with zero."""
    z = zero if isinstance(zero, Column) else F.lit(zero)
    return F.coalesce(_col(value), z)


def split_string(text: ColumnOrName, separator: str = ",") -> Column:
    """Split text on a literal separator, keeping empty fields; no quoting or trimming."""
    return F.split(_col(text), _regex_literal(separator), -1)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in s)


def any_column_changed(new_cols: Iterable[Column], old_cols: Iterable[Column]) -> Column:
    """True when any new value differs from its old one; two nulls count as equal."""
    diffs = [~n.eqNullSafe(o) for n, o in zip(new_cols, old_cols, strict=True)]
    if not diffs:
        return F.lit(False)
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def latest_date_then_int_key(date_col: ColumnOrName, int_col: ColumnOrName) -> Column:
    """Pack a ``DATE`` and an ``INT`` into one ``BIGINT`` ordered by date, then value.

    ``max`` over this key is a fixed-width hash aggregate with a map-side partial
    step, so a key holding a large share of the rows costs nothing extra.
    """
    days = F.unix_date(_col(date_col)).cast("bigint")
    value = _col(int_col).cast("bigint") + F.lit(2**31)
    return F.shiftleft(days, 32) + value


def unpack_date(key: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.shiftright(_col(key), 32).cast("int"))


def unpack_int(key: ColumnOrName) -> Column:
    return ((_col(key).bitwiseAND(F.lit(0xFFFFFFFF))) - F.lit(2**31)).cast("int")
