"""Column expressions shared by the marts, checks and cleaning jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.specs import PAID

# Rating bands on the 1-5 user rating: lower bound (inclusive) and label,
# checked from the top; anything below the last bound, NULL included, is 'Poor'.
RATING_BANDS = ((Decimal("4.5"), "Excellent"), (Decimal("4.0"), "Good"), (Decimal("3.0"), "Average"))
RATING_FALLBACK = "Poor"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_ratings(rating: Column | str) -> Column:
    """Band a user rating: Excellent, Good, Average, else Poor (NULL included)."""
    rating = _col(rating)
    expr = None
    for bound, label in RATING_BANDS:
        cond = rating >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(RATING_FALLBACK)


def is_paid(status: Column | str = "payment_status", paid: str = PAID) -> Column:
    """Exact, case-sensitive status test for filters; a NULL status is not kept.

    Left as a plain equality (NULL for a NULL status) so Parquet can take it
    as a pushed filter.
    """
    return _col(status) == F.lit(paid)


def month_bucket(ts: Column | str) -> Column:
    """First instant of the calendar month of a zone-less timestamp.

    Truncating through ``date`` keeps the value zone-less; ``date_trunc`` on a
    zone-less input would answer with a zoned timestamp.
    """
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def safe_ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """Exact ``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    Works on whole numbers: ``(2 * 10^s * |num| + den) div (2 * den)`` is the
    correctly rounded quotient, with no intermediate rounding of the kind a
    fixed-scale decimal division would add.
    """
    num, den = _col(num).cast("long"), _col(den).cast("long")
    factor = 10 ** scale
    top = F.abs(num) * F.lit(2 * factor) + den
    bottom = den * F.lit(2)
    # (top - top mod bottom) is a multiple of bottom, so this decimal division is exact.
    whole = ((top - F.pmod(top, bottom)).cast("decimal(38,0)")
             / bottom.cast("decimal(38,0)")).cast("decimal(38,0)")
    signed = F.when(num < 0, -whole).otherwise(whole)
    scaled = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast(
        f"decimal(38,{scale})")).otherwise(scaled)


def normalize_phone(phone: Column | str, max_len: int = 15) -> Column:
    """Keep only Unicode decimal digits, then the first ``max_len`` characters."""
    digits = F.regexp_replace(_col(phone), r"\P{Nd}", "")
    return F.substring(digits, 1, max_len)


def strip_trailing_dots(title: Column | str) -> Column:
    """Remove every '.' at the very end of a text; nothing else changes."""
    # \z is the very end of the text; $ would also stop before a final line break.
    return F.regexp_replace(_col(title), r"\.+\z", "")


def order_total(tickets: Column | str, price: Column | str) -> Column:
    """Tickets times unit price, exact (decimal), NULL when either is NULL."""
    return (_col(tickets).cast("decimal(10,0)") * _col(price)).cast("decimal(16,2)")


def offset_timestamp(ts: Column | str, days: int, hours: int) -> Column:
    """Shift a zone-less time by whole days and hours, exact to the microsecond."""
    return _col(ts) + F.make_dt_interval(F.lit(days), F.lit(hours))
