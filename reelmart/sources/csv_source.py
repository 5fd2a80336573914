"""Read a folder of CSV uploads into typed rows, each with a validation result.

Spark's CSV reader silently repairs malformed quoting, skips lines of spaces and treats the first non-blank line
as the header. Files are therefore read as text, which is splittable, and parsed with column expressions.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.parsing import (
    null_if_token,
    parse_as,
    percent_decode,
    split_csv_line,
)
from reelmart.operators.numbering import row_index_in_partition
from reelmart.session import task_count
from reelmart.sources.multiline import assemble_records
from reelmart.sources.schemas import NULL_TOKENS, STAGING_TABLES, Field, TableSpec
from reelmart.storage import files
from reelmart.storage.warehouse import WarehouseError

# Field validation errors in priority order. A line's rejection reason is the first of these found in any field.
FIELD_PROBLEMS = ("missing", "bad_type", "too_long")

FILE_NAMES = "|".join(re.escape(table.file_name) for table in STAGING_TABLES)
_SOURCE_PATH_PATTERN = (
    rf"/(?:upload_id=)?([^/]+)/(?:file_name=)?({FILE_NAMES})(?:\.gz)?(?:/|\z)"
)


class MissingFilesError(WarehouseError):
    """Raised when no upload contains a required file, since the load would otherwise empty its table."""


@dataclass(frozen=True)
class CsvFormat:
    """UTF-8, comma-separated, untrimmed and optionally double-quoted. An unquoted empty field is always null."""

    skip_header: bool = False
    null_tokens: tuple[str, ...] = ()
    check_lengths: bool = True
    # Allows line breaks inside quotes. An unclosed quote then merges the following lines into its record.
    multiline: bool = False

    @classmethod
    def of_upload(cls, table: TableSpec) -> "CsvFormat":
        """Return the standard upload format for a table."""
        return cls(skip_header=True, null_tokens=table.null_tokens)


DEFAULT_FORMAT = CsvFormat(null_tokens=NULL_TOKENS)


@dataclass(frozen=True)
class CsvSource:
    """A source folder and its default CSV format. A format passed to a load overrides the default entirely.

    Files are in the root folder or in one subfolder per upload, and may be gzipped as `<name>.gz`. A large file
    may be a folder of part files, each with its own header. A table with no files raises an error, unless
    `allow_missing` is set, in which case it is read as empty.
    """

    spark: SparkSession
    folder: str
    default_format: CsvFormat = DEFAULT_FORMAT
    allow_missing: bool = False

    def pattern(self, tables: Iterable[TableSpec]) -> str:
        layouts = ("{}", "{}.gz", "*/{}", "*/{}.gz", "*/file_name={}")
        return f"{self.folder}/{{{','.join(layout.format(table.file_name) for table in tables for layout in layouts)}}}"

    def present(self, tables: Collection[TableSpec]) -> list[TableSpec]:
        """Return the tables that have a file. Raise if any table has none, unless `allow_missing` is set."""
        found = [
            table for table in tables if files.exists(self.spark, self.pattern([table]))
        ]
        if (
            missing := [table.file_name for table in tables if table not in found]
        ) and not self.allow_missing:
            raise MissingFilesError(
                f"No upload in {self.folder} holds {', '.join(missing)}."
            )
        return found

    def read_all(
        self, formats: Mapping[TableSpec, CsvFormat | None]
    ) -> dict[TableSpec, DataFrame]:
        """Read each table in `formats`. See `read` for the output schema."""
        found = self.present(formats)
        return {
            table: read_files(
                self.spark,
                [self.pattern([table])] * (table in found),
                table,
                fmt or self.default_format,
            )
            for table, fmt in formats.items()
        }

    def read(self, table: TableSpec, csv_format: CsvFormat | None = None) -> DataFrame:
        """Read every line of a table's files into typed columns plus `path`, `line_text`, `is_data` and `reason`.

        `is_data` is false for headers and empty lines. A rejected line has a `reason` and null typed columns.
        """
        return self.read_all({table: csv_format})[table]


def read_files(
    spark: SparkSession, patterns: list[str], table: TableSpec, csv_format: CsvFormat
) -> DataFrame:
    """Read and parse the files matching the glob patterns. See `CsvSource.read` for the output schema."""
    if csv_format.multiline:
        return parse_lines(
            assemble_records(read_lines(spark, patterns, lineSep="\n")),
            table,
            csv_format,
        )
    return parse_lines(
        read_lines(spark, patterns).drop("split_start", "position"), table, csv_format
    )


@lru_cache(maxsize=1)
def _with_one_split_per_partition(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Copy the session with the file open cost set to the max partition size, so splits never share a partition."""
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        # Application-level settings cannot be set on a session, and already apply to it.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        session.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def read_lines(spark: SparkSession, patterns: list[str], **options: str) -> DataFrame:
    """Read each line's `path`, `line_text`, `split_start`, `position` within the split and `is_first` flag.

    Each input split is scanned as its own partition, so indexing a partition's rows identifies the first line of
    each file in one pass without a shuffle. Small splits are then coalesced into reasonably sized tasks.
    """
    lines = spark.sql(
        "SELECT '' AS path, 0L AS split_start, 0L AS position, '' AS line_text LIMIT 0"
    )
    if patterns:
        session = _with_one_split_per_partition(
            spark, frozenset(spark.conf.getAll.items())
        )
        text = session.read.text(patterns, recursiveFileLookup=True, **options)
        indexed = text.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            row_index_in_partition(),
            "value",
        )
        lines = lines.union(indexed)
    is_first = (F.col("split_start") == 0) & (F.col("position") == 0)
    return lines.withColumn("is_first", is_first).coalesce(task_count(spark))


def source_file_columns() -> list[Column]:
    """Extract `upload` (the name of the file's parent folder) and the base `file_name` from a line's path."""
    upload, name = (
        F.regexp_extract("path", _SOURCE_PATH_PATTERN, group) for group in (1, 2)
    )
    return [percent_decode(upload).alias("upload"), name.alias("file_name")]


def split_fields(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Split `line_text` by position into a table's columns as strings, adding a `reason` for malformed lines."""
    fields = F.col("_fields")
    reason = F.when(fields.isNull(), "quoting").when(
        F.size(fields) != len(table.fields), "field_count"
    )
    raw_columns = [
        F.get(fields, position).alias(name)
        for position, name in enumerate(table.columns)
    ]
    tokenized = lines.withColumn("_fields", split_csv_line(F.col("line_text")))
    return tokenized.select(*lines.columns, *raw_columns, reason.alias("reason"))


def _field_violation(field: Field, csv_format: CsvFormat) -> Column:
    text = F.col(field.name)
    violation = F.when(
        text.isNull(), F.lit("missing" if field.required else None).cast("string")
    )
    if not field.is_text:
        return violation.when(F.col(f"_{field.name}_value").isNull(), "bad_type")
    if csv_format.check_lengths and field.max_length is not None:
        return violation.when(F.length(text) > field.max_length, "too_long")
    return violation


def _with_parsed_values(
    df: DataFrame, table: TableSpec, csv_format: CsvFormat
) -> DataFrame:
    normalized = df.withColumns(
        {
            name: null_if_token(F.col(name), csv_format.null_tokens)
            for name in table.columns
        }
    )
    return normalized.withColumns(
        {
            f"_{field.name}_value": parse_as(F.col(field.name), field.data_type)
            for field in table.fields
        }
    )


def parse_lines(lines: DataFrame, table: TableSpec, csv_format: CsvFormat) -> DataFrame:
    """Parse and validate lines, adding a table's typed columns, `is_data` and `reason`.

    With `skip_header`, an `is_first` line is treated as a header regardless of its content. A line flagged as a
    `fragment` of a record with malformed quoting is rejected even if it is valid on its own.
    """
    is_data = F.col("line_text") != ""
    if csv_format.skip_header:
        is_data &= ~F.col("is_first")
    df = split_fields(lines.withColumn("is_data", is_data).drop("is_first"), table)
    if "fragment" in lines.columns:
        df = df.withColumn(
            "reason", F.when(F.col("fragment"), "quoting").otherwise(F.col("reason"))
        )
        df = df.drop("fragment")
    violations = F.array(
        *[_field_violation(field, csv_format) for field in table.fields]
    )
    reason = F.coalesce(
        "reason",
        *[F.when(F.array_contains("_problems", name), name) for name in FIELD_PROBLEMS],
    )
    parsed = (
        _with_parsed_values(df, table, csv_format)
        .withColumn("_problems", violations)
        .withColumn("reason", reason)
    )
    is_valid = F.col("reason").isNull()
    values = {name: F.when(is_valid, F.col(f"_{name}_value")) for name in table.columns}
    return parsed.withColumns(values).select(df.columns)


def failing_fields(
    df: DataFrame, table: TableSpec, csv_format: CsvFormat, keep: list[str]
) -> DataFrame:
    """Return one row per field that fails validation, among the lines that `split_fields` could split."""
    field_checks = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.when(F.col("reason").isNull(), _field_violation(field, csv_format)).alias(
                "problem"
            ),
            F.col(field.name).alias("field_text"),
        )
        for field in table.fields
    ]
    results = _with_parsed_values(df, table, csv_format).select(
        *keep, F.inline(F.array(*field_checks))
    )
    return results.filter(F.col("problem").isNotNull())
