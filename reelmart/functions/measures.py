"""Ratio, mean and date-part expressions with the precision and types used in the mart's output."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)


def exact_mean(value: Column | str) -> Column:
    """Compute the mean of a decimal column from its exact sum. `avg` would keep only four extra decimal places."""
    return safe_divide(F.sum(value), F.count(value))


def to_fixed_point(weight: Column) -> Column:
    """Convert a weight to a fixed-point integer so that sums, and ties between them, do not depend on row order."""
    return F.floor(weight * 1_000_000)


def calendar_parts(date: Column | str, prefix: str = "") -> list[Column]:
    """Extract `day` (of the month), `month` and `year` columns from a date, with an optional name prefix."""
    extractors = {"day": F.dayofmonth, "month": F.month, "year": F.year}
    return [
        extract(date).cast("long").alias(prefix + name)
        for name, extract in extractors.items()
    ]


def release_year() -> Column:
    """Return the year of a film's release date, which may differ from its stated year."""
    return F.year("date_published").cast("long").alias("release_year")
