"""Three modes for rounding published metrics to two decimal places, plus percentage helpers.

The modes differ only on ties, and each published column must use a specific one:

    value   round_scaled   round_exact   round_decimal
    0.125   0.12           0.12          0.13
    2.675   2.68           2.67          2.68
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_scaled(value: Column) -> Column:
    """Scale by 100 in double precision, round half to even and scale back. Used for length of stay in reports."""
    return F.rint(value * 100) / 100


def round_exact(value: Column) -> Column:
    """Round the double's exact binary value half to even. Used for rates and the KPI median."""
    return F.coalesce(
        F.call_function("format_number", value, F.lit("0.00")).try_cast("double"), value
    )


def round_decimal_sql(value: str) -> str:
    """Return SQL that treats a double as a decimal with 15 significant digits and rounds half away from zero.

    Used by the SQL views. Limiting to 15 digits also absorbs floating-point error caused by summation order.
    """
    return f"round(CAST(format_string('%.14e', CAST({value} AS DOUBLE)) AS DOUBLE), 2)"


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return an unrounded percentage, or 0 if `denominator` is 0. The result may exceed 100."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded to two decimal places, as published in the reports."""
    return round_exact(percent(numerator, denominator))
