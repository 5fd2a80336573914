"""Strict string parsing. Spark's built-in casts would accept `2019` as a date and ` 7 ` as a number."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, StringType

_TYPE_PATTERNS = {
    LongType: r"\A[+-]?[0-9]+\z",
    DecimalType: r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# A CSV field is quoted (with inner quotes doubled), unquoted (not starting with a quote) or empty.
# Possessive quantifiers avoid backtracking, so a line of any length is matched in one pass.
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_CSV_FIELD = rf'{_UNCLOSED_QUOTED_FIELD}"|[^",][^,]*+|'


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null if it is malformed or out of range. Decimals round half up."""
    if isinstance(data_type, StringType):
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[type(data_type)]), text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def is_well_quoted(line: Column) -> Column:
    """Check that every quoted field is closed immediately before a comma or the end of the line."""
    return line.rlike(rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, returning null if a quote is unclosed or text follows a closing quote.

    An unquoted empty field becomes null, while a quoted empty field becomes an empty string.
    """
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    return F.transform(
        F.when(~line.contains('"'), F.split(line, ",")).when(
            is_well_quoted(line), fields
        ),
        _unquote,
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, meaning the record continues on the next line."""
    return line.contains('"') & line.rlike(
        rf"\A(?:(?:{_CSV_FIELD}),)*+{_UNCLOSED_QUOTED_FIELD}\z"
    )


def percent_decode(text: Column) -> Column:
    """Decode the %XX escapes in a path segment. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def null_if_token(text: Column, tokens: tuple[str, ...]) -> Column:
    return F.when(~text.isin(*tokens), text) if tokens else text


def parse_comma_list(text: Column, ignore: tuple[str, ...] = ("",)) -> Column:
    """Split a comma-separated list into distinct, trimmed entries, excluding those in `ignore`."""
    entries = F.transform(F.split(text, ","), lambda entry: F.trim(entry))
    return F.array_except(entries, F.lit(list(ignore)))
