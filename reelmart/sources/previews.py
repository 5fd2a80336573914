"""Preview how the loader would parse a folder's archived uploads, without staging anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.joins import union_all
from reelmart.sources.csv_source import CsvFormat, source_file_columns
from reelmart.sources.queries import restore_csv_source
from reelmart.sources.schemas import (
    MOVIES,
    NAMES,
    NULL_TOKENS,
    RATINGS,
    STAGING_TABLES,
    TableSpec,
)


def _data_lines(
    spark: SparkSession, data_dir: str, table: TableSpec, csv_format: CsvFormat | None
) -> DataFrame:
    return (
        restore_csv_source(spark, data_dir, [table])
        .read(table, csv_format)
        .filter("is_data")
    )


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded rating line with its parsed values and its rejection reason, if any."""
    lines = _data_lines(spark, data_dir, RATINGS, CsvFormat.of_upload(RATINGS))
    return lines.select("line_text", "reason", *RATINGS.columns)


def people_lines_in_default_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of the people files using the source folder's default format, which skips no header."""
    return _data_lines(spark, data_dir, NAMES, None).select("line_text", "reason")


def film_lines_with_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each film line's duration and gross income with NULL and empty strings parsed as null."""
    lines = _data_lines(
        spark, data_dir, MOVIES, CsvFormat(skip_header=True, null_tokens=NULL_TOKENS)
    )
    return lines.select("line_text", "reason", "duration", "worldwide_gross_income")


def film_titles_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded film line with its parsed title and languages, the fields that most often need quoting."""
    lines = _data_lines(spark, data_dir, MOVIES, CsvFormat.of_upload(MOVIES))
    return lines.select("line_text", "reason", "title", "languages")


def blank_studio_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted films whose studio is omitted (parsed as null) and those where it is a quoted empty string."""
    is_accepted = F.col("reason").isNull()
    studio = F.col("production_company")
    return _data_lines(spark, data_dir, MOVIES, CsvFormat.of_upload(MOVIES)).select(
        F.count_if(is_accepted & studio.isNull()).alias("null_count"),
        F.count_if(is_accepted & (studio == "")).alias("empty_count"),
    )


def upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's skipped header. Columns load by position, so use this to detect reordered columns."""
    source = restore_csv_source(spark, data_dir)
    columns = ["path", "line_text", "is_data"]
    lines = union_all(
        source.read(table, CsvFormat.of_upload(table)).select(columns)
        for table in STAGING_TABLES
    )
    return lines.filter(~F.col("is_data") & (F.col("line_text") != "")).select(
        *source_file_columns(), "line_text"
    )
