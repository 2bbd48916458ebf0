"""Column expressions shared by the models, marts and reports.

Everything here returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that take an order line out of the "valid" revenue figures.
# Comparison is exact: case and surrounding spaces matter.
EXCLUDED_ORDER_STATUSES = ("CANCELLED", "RETURNED")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_order(status: str | Column = "order_status") -> Column:
    """True for statuses that count as revenue; a NULL status is not valid."""
    s = col_(status)
    return s.isNotNull() & ~s.isin(*EXCLUDED_ORDER_STATUSES)


def flag_to_bool(c: str | Column) -> Column:
    """Integer flag to boolean: 0 is false, any other value true, NULL stays NULL."""
    x = col_(c)
    return F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(x != 0)


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def to_day(ts: str | Column) -> Column:
    """Calendar day of a wall-clock timestamp (no time-zone shift for timestamp_ntz)."""
    return F.to_date(col_(ts))


def month_start(ts_or_date: str | Column) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(col_(ts_or_date)), "month")


def date_key(d: str | Column) -> Column:
    """Integer yyyymmdd key of a date."""
    x = col_(d)
    return (F.year(x) * 10000 + F.month(x) * 100 + F.dayofmonth(x)).cast("int")


def iso_day_of_week(d: str | Column) -> Column:
    """ISO weekday: Monday 1 .. Sunday 7."""
    return (F.weekday(col_(d)) + 1).cast("smallint")


def line_value(qty: str | Column = "qty", price: str | Column = "unit_price",
               discount: str | Column = "discount_amount") -> Column:
    """Value of a cart line: quantity times unit price minus the line's discount."""
    return col_(qty) * col_(price) - col_(discount)


def canonical_text(c: Column, dtype) -> Column:
    """Normalise one value to comparable text.

    NULL becomes ``NULL``; numbers are rounded half-even to two decimals;
    timestamps are cut to the second; dates are ISO; text is unchanged.
    """
    from pyspark.sql import types as T

    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType, T.IntegerType,
                          T.LongType, T.ShortType, T.ByteType)):
        txt = F.bround(c, 2).cast("decimal(38,2)").cast("string")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        txt = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.DateType):
        txt = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.BooleanType):
        txt = F.when(c, F.lit("true")).otherwise(F.lit("false"))
    else:
        txt = c.cast("string")
    return F.coalesce(txt, F.lit("NULL"))
