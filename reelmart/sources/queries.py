"""Replay the uploads in a folder's line archive through the CSV loader and return the resulting tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.joins import union_all
from reelmart.sources.archive import restore_uploads
from reelmart.sources.catalogue import read_table
from reelmart.sources.csv_source import CsvFormat, CsvSource
from reelmart.sources.loading import (
    LOAD_REPORT,
    QUARANTINE,
    OnBadLine,
    load_uploads,
    recover_quarantined_lines,
    upload_formats,
)
from reelmart.sources.schemas import (
    CAST,
    DIRECTING,
    GENRES,
    MOVIES,
    NAMES,
    RATINGS,
    STAGING_TABLES,
    TableSpec,
)
from reelmart.storage.scratch import scratch_folder
from reelmart.storage.warehouse import Warehouse


def restore_csv_source(
    spark: SparkSession, data_dir: str, tables=STAGING_TABLES
) -> CsvSource:
    """Restore the archived files of the given tables to a scratch source folder. Missing files are allowed."""
    is_requested = F.col("file_name").isin([table.file_name for table in tables])
    folder = scratch_folder(spark, "uploads")
    restore_uploads(
        read_table(spark, data_dir, "csv_lines").filter(is_requested), folder
    )
    return CsvSource(spark, folder, allow_missing=True)


def replay_load(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[TableSpec, CsvFormat | None],
    on_bad_line: OnBadLine = OnBadLine.QUARANTINE,
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    load_uploads(
        restore_csv_source(spark, data_dir, formats), warehouse, formats, on_bad_line
    )
    return warehouse


def _load_table(
    spark: SparkSession, data_dir: str, table: TableSpec, strict: bool
) -> DataFrame:
    on_bad_line = OnBadLine.FAIL if strict else OnBadLine.QUARANTINE
    return replay_load(spark, data_dir, upload_formats([table]), on_bad_line).read(
        table.name
    )


def _with_upload_id(df: DataFrame) -> DataFrame:
    return df.withColumn("upload", F.col("upload").cast("long")).withColumnRenamed(
        "upload", "upload_id"
    )


def load_movies(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage the films. Their format has no null tokens, so a literal NULL stays a string."""
    return _load_table(spark, data_dir, MOVIES, strict)


def load_genres(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage the genre links."""
    return _load_table(spark, data_dir, GENRES, strict)


def load_names(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage the people. NULL and empty strings are parsed as null, and lines without a name are rejected."""
    return _load_table(spark, data_dir, NAMES, strict)


def load_ratings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage the ratings, keeping one decimal place."""
    return _load_table(spark, data_dir, RATINGS, strict)


def load_director_mapping(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage the directing credits."""
    return _load_table(spark, data_dir, DIRECTING, strict)


def load_role_mapping(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage the cast credits."""
    return _load_table(spark, data_dir, CAST, strict)


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all six tables and return the quarantined lines, each with its source file and rejection reason."""
    return _with_upload_id(
        replay_load(spark, data_dir, upload_formats()).read(QUARANTINE)
    )


def load_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each file on an all-or-nothing basis and return the load status per file."""
    return _with_upload_id(
        replay_load(spark, data_dir, upload_formats(), OnBadLine.REFUSE_FILE).read(
            LOAD_REPORT
        )
    )


def load_movies_default_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the films in the source folder's default format, which has null tokens and skips no header."""
    return replay_load(spark, data_dir, {MOVIES: None}).read(MOVIES.name)


def retry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all six tables, retry the quarantined lines in the default format, and count recovered rows per table."""
    initial = replay_load(spark, data_dir, upload_formats())
    retried = Warehouse(spark, initial.database)
    recover_quarantined_lines(retried)

    def summarize_recovery(table: TableSpec) -> DataFrame:
        rows_before = F.lit(initial.snapshot(table.name).row_count).cast("long")
        null_count = sum(F.count_if(F.col(name).isNull()) for name in table.columns)
        rejected_count = (
            retried.read(QUARANTINE)
            .filter(F.col("file_name") == table.file_name)
            .agg(F.count("*"))
        )
        counts_after = retried.read(table.name).agg(
            F.count("*").alias("rows_after"), null_count.alias("null_fields")
        )
        return counts_after.select(
            F.lit(table.file_name).alias("file_name"),
            rows_before.alias("rows_before"),
            (F.col("rows_after") - rows_before).alias("rows_recovered"),
            "rows_after",
            rejected_count.scalar().alias("still_rejected"),
            "null_fields",
        )

    return union_all(map(summarize_recovery, STAGING_TABLES))
