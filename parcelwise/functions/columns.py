"""Scalar column expressions: text cleaning, wall-clock times, delay rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from parcelwise import schemas as S

_MICROS_PER_DAY = 86_400_000_000.0


def spaces_trimmed(c: Column) -> Column:
    """Remove leading and trailing spaces only; tabs and other blanks stay."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    All other letters are lower-cased.  The text is split after each
    non-letter character, and each piece gets its first character
    upper-cased and the rest lower-cased.
    """
    pieces = F.split(c, r"(?<=\P{L})")
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def parse_wall_clock(c: Column, source_type: DataType | None = None) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` wall-clock text into a zone-less time.

    Text of any other shape, or naming an impossible time (February 30th,
    month 00, an empty string), becomes NULL.  Columns that already hold a
    time are passed through as a zone-less time.
    """
    if isinstance(source_type, TimestampNTZType):
        return c
    if isinstance(source_type, TimestampType):
        return c.cast(TimestampNTZType())
    text = c if source_type is None or isinstance(source_type, StringType) else c.cast("string")
    return F.when(text.rlike(S.TIME_TEXT_PATTERN), text.try_cast(TimestampNTZType()))


def _micros_of_day(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with their fraction, as decimal(8,6)
    return (F.hour(ts).cast("bigint") * 3_600_000_000 + F.minute(ts).cast("bigint") * 60_000_000
            + (seconds * 1_000_000).cast("bigint"))


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact ``later - earlier`` of two zone-less times in microseconds.

    Computed from calendar days and time of day, so no session time zone (and
    no daylight-saving jump) enters the difference.
    """
    days = F.datediff(F.to_date(later), F.to_date(earlier)).cast("bigint")
    return days * 86_400_000_000 + _micros_of_day(later) - _micros_of_day(earlier)


def days_between(later: Column, earlier: Column) -> Column:
    """Exact difference ``later - earlier`` in fractional days; NULL if a side is."""
    return micros_between(later, earlier) / F.lit(_MICROS_PER_DAY)


def weekday_sunday_zero(ts: Column) -> Column:
    """Day of the week with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def month_start(ts: Column) -> Column:
    """First instant of the calendar month of a zone-less time (zone-free)."""
    return F.trunc(F.to_date(ts), "month").cast(TimestampNTZType())


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Calendar months from ``earlier`` to ``later``: 12 x year gap + month gap."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def is_late(delay_days: Column) -> Column:
    """1 when the delivery came after the estimate, else 0 (NULL delay gives 0)."""
    return F.when(delay_days > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def delay_bucket(delay_days: Column, edges: tuple[float, float, float] = S.DELAY_EDGES) -> Column:
    """Delay bucket; each edge belongs to the earlier bucket, NULL falls to early."""
    early_edge, on_time_edge, slight_edge = edges
    return (
        F.when(delay_days > slight_edge, F.lit(S.BUCKET_SEVERE))
        .when(delay_days > on_time_edge, F.lit(S.BUCKET_SLIGHT))
        .when(delay_days > early_edge, F.lit(S.BUCKET_ON_TIME))
        .otherwise(F.lit(S.BUCKET_EARLY))
    )


def bucket_ordinal(bucket: Column) -> Column:
    """1-based position of a delay bucket from early to severe; NULL if unknown."""
    expr = None
    for pos, name in enumerate(S.BUCKET_ORDER, start=1):
        expr = (F.when(bucket == name, F.lit(pos)) if expr is None else expr.when(bucket == name, F.lit(pos)))
    return expr


def risk_level(p: Column) -> Column:
    """Risk tier of an unrounded delay probability."""
    return (
        F.when(p >= S.RISK_HIGH_AT, F.lit(S.RISK_HIGH))
        .when(p >= S.RISK_MEDIUM_AT, F.lit(S.RISK_MEDIUM))
        .when(p.isNotNull(), F.lit(S.RISK_LOW))
    )


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into ``[lo, hi]``; NULL stays NULL (unlike ``least``/``greatest``)."""
    out = c
    if lo is not None and hi is not None:
        return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
    if lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(c)
    if hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(c)
    return out


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double as NumPy does: ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(c.cast("double") * scale) / scale


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
