"""Parse revenue stored as strings with a currency prefix, such as `$ 10 998 729` or `INR 530000`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelmart.functions.parsing import parse_as


def is_usd(revenue: Column) -> Column:
    """Check whether the value has a dollar prefix, excluding null placeholders such as `$ NULL`."""
    return revenue.startswith("$") & ~revenue.contains("NULL")


def strip_dollar_formatting(revenue: Column) -> Column:
    """Remove the `$ ` prefix and the spaces used as thousands separators."""
    return F.replace(F.replace(revenue, F.lit("$ ")), F.lit(" "))


def usd_amount(revenue: Column, strict: bool = False) -> Column:
    """Parse a whole-dollar amount as a long. Other currencies return null and are not converted.

    A malformed dollar amount, such as `$5` or `$ 1,000`, also returns null, or fails the job if `strict` is set.
    """
    amount = parse_as(strip_dollar_formatting(revenue), LongType())
    if strict:
        amount = F.coalesce(
            amount,
            F.raise_error(F.concat(F.lit("Unreadable dollar amount: "), revenue)),
        )
    return F.when(is_usd(revenue), amount)


def revenue_parse_status(revenue: Column) -> Column:
    """Return `ok` if `usd_amount` can parse the value, otherwise `missing`, `not_dollar` or `unreadable`."""
    return (
        F.when(revenue.isNull() | (revenue == "") | revenue.contains("NULL"), "missing")
        .when(~revenue.startswith("$"), "not_dollar")
        .when(usd_amount(revenue).isNotNull(), "ok")
        .otherwise("unreadable")
    )
