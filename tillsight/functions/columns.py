"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Invoice timestamps read "2020-12-02 09:00:00" or, month first, "12/2/2020 9:00".
YEAR_FIRST = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"

# Smallest double step above 1.0; reconstruction errors are floored here before log10.
MACHINE_EPSILON = 2.220446049250313e-16


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_timestamp(c: Column) -> Column:
    """Wall-clock time from either format, whatever the session's time zone; impossible dates and junk give null."""
    text = F.when(c.rlike(YEAR_FIRST), c).when(c.rlike(MONTH_FIRST), F.regexp_replace(c, MONTH_FIRST, "$3-$1-$2 $4:$5:00"))
    return text.try_cast("timestamp_ntz")


def parse_customer_id(c: Column) -> Column:
    """Customer number from text or float: trimmed, read as a decimal, rounded half to even."""
    text = strip_ws(c.cast("string"))
    as_decimal = text.try_cast("decimal(38,18)")
    return F.bround(as_decimal, 0).try_cast("bigint")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def is_positive(c: Column) -> Column:
    """True only for a number above 0; null and NaN fail."""
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


def starts_with_cancel(invoice_no: Column, prefix: str = "C") -> Column:
    """True when the (stripped) invoice starts with the upper-case cancel prefix; null stays null."""
    return invoice_no.startswith(prefix)


def log_error(c: Column, floor: float = MACHINE_EPSILON) -> Column:
    """log10 of an error, floored at machine epsilon; null stays null."""
    return F.when(c.isNotNull(), F.log10(F.greatest(c, F.lit(floor))))
