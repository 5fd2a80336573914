"""Load CSV uploads into staging tables, with configurable handling of bad lines."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelmart.operators.joins import skew_join, union_all
from reelmart.session import run_concurrently
from reelmart.sources.csv_source import (
    DEFAULT_FORMAT,
    CsvFormat,
    CsvSource,
    source_file_columns,
    parse_lines,
)
from reelmart.sources.schemas import STAGING_TABLES, TableSpec
from reelmart.storage import files
from reelmart.storage.parquet import Snapshot, observe_count
from reelmart.storage.scratch import materialize, scratch_scope
from reelmart.storage.warehouse import Warehouse, WarehouseError

QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"
LOADED_FILES = "loaded_files"

_REJECTED_LINE = StructType(
    [StructField(name, StringType()) for name in ("path", "line_text", "reason")]
)


class OnBadLine(str, Enum):
    """How to handle a bad line: quarantine only that line, reject its entire file, or fail the load."""

    QUARANTINE = "quarantine"
    REFUSE_FILE = "refuse-file"
    FAIL = "fail"


class BadLineError(WarehouseError):
    """Raised when a strict load encounters an invalid line. Nothing is published."""


def is_streamed(warehouse: Warehouse) -> bool:
    """Return whether a stream populates staging. It never rereads a file, so removed rows would not be reloaded."""
    return LOADED_FILES in warehouse.tables


def upload_formats(
    tables: Iterable[TableSpec] = STAGING_TABLES, multiline: bool = False
) -> dict[TableSpec, CsvFormat]:
    return {
        table: replace(CsvFormat.of_upload(table), multiline=multiline)
        for table in tables
    }


def _write_accepted_and_rejected(
    warehouse: Warehouse, table: TableSpec, lines: DataFrame
) -> tuple[Snapshot, str]:
    """Parse each line once, writing accepted rows and rejected lines to separate partitions in the same pass."""
    is_rejected = F.col("reason").isNotNull()
    error_columns = [
        F.when(is_rejected, F.col(name)).alias(name) for name in _REJECTED_LINE.names
    ]
    df = lines.filter("is_data").select(
        *table.columns, *error_columns, is_rejected.alias("rejected")
    )
    folder = warehouse.new_folder(table.name)
    observed, get_accepted_count = observe_count(df, ~F.col("rejected"))
    observed.write.partitionBy("rejected").parquet(folder)
    valid_dir, invalid_dir = (
        files.make_folder(warehouse.spark, f"{folder}/rejected={flag}")
        for flag in ("false", "true")
    )
    return Snapshot((valid_dir,), table.schema, get_accepted_count()), invalid_dir


def _write_quarantine(warehouse: Warehouse, rejected: DataFrame) -> Snapshot:
    return warehouse.write(
        QUARANTINE, rejected.select(*source_file_columns(), "line_text", "reason")
    )


def write_accepted_lines(
    warehouse: Warehouse, lines: Mapping[TableSpec, DataFrame]
) -> dict[str, Snapshot]:
    """Write, but do not publish, each table's accepted rows and a single quarantine table of all rejected lines."""
    writes = {
        table.name: partial(_write_accepted_and_rejected, warehouse, table, df)
        for table, df in lines.items()
    }
    results = run_concurrently(warehouse.spark, writes)
    rejected = warehouse.spark.read.schema(_REJECTED_LINE).parquet(
        *[folder for _, folder in results.values()]
    )
    snapshots = {name: accepted for name, (accepted, _) in results.items()}
    return {**snapshots, QUARANTINE: _write_quarantine(warehouse, rejected)}


def write_valid_files(
    warehouse: Warehouse, lines: Mapping[TableSpec, DataFrame]
) -> dict[str, Snapshot]:
    """Like `write_accepted_lines`, but exclude every file that has a bad line and write a per-file load report."""
    spark = warehouse.spark
    is_rejected = F.col("is_data") & F.col("reason").isNotNull()
    parsed = run_concurrently(
        spark,
        {
            table: partial(
                materialize,
                df.withColumn("line_text", F.when(is_rejected, F.col("line_text"))),
                "parsed",
            )
            for table, df in lines.items()
        },
    )
    validation_results = union_all(
        df.select("is_data", *_REJECTED_LINE.names) for df in parsed.values()
    )
    file_window = Window.partitionBy("upload", "file_name")
    part_stats = materialize(
        validation_results.groupBy("path")
        .agg(
            F.count_if("is_data").alias("data_lines"),
            F.count_if(is_rejected).alias("bad_lines"),
        )
        .select("*", *source_file_columns())
        .withColumn(
            "status",
            F.when(F.sum("bad_lines").over(file_window) == 0, "loaded").otherwise(
                "refused"
            ),
        ),
        "file_parts",
    )
    rejected_paths = part_stats.filter(F.col("status") == "refused").select("path")
    report = part_stats.groupBy("upload", "file_name", "status").agg(
        F.sum("data_lines").alias("data_lines"),
        F.sum("bad_lines").alias("bad_lines"),
        F.sum(
            F.when(F.col("status") == "loaded", F.col("data_lines")).otherwise(0)
        ).alias("rows_loaded"),
    )

    def write_staging_table(table: TableSpec) -> Snapshot:
        accepted = skew_join(
            parsed[table].filter("is_data"), rejected_paths, "path", "left_anti"
        )
        return warehouse.write(table.name, accepted.select(table.columns))

    writes = {table.name: partial(write_staging_table, table) for table in parsed}
    writes[QUARANTINE] = partial(
        _write_quarantine, warehouse, validation_results.filter(is_rejected)
    )
    writes[LOAD_REPORT] = partial(warehouse.write, LOAD_REPORT, report)
    return run_concurrently(spark, writes)


def write_uploads(
    source: CsvSource,
    warehouse: Warehouse,
    formats: Mapping[TableSpec, CsvFormat | None] | None = None,
    on_bad_line: OnBadLine = OnBadLine.QUARANTINE,
) -> dict[str, Snapshot]:
    """Write the tables for `load_uploads` without publishing, so a job can commit them along with its own state."""
    if not files.exists(warehouse.spark, source.folder):
        raise WarehouseError(f"The source folder {source.folder} does not exist.")
    lines = source.read_all(formats or upload_formats())
    if on_bad_line == OnBadLine.REFUSE_FILE:
        with scratch_scope():
            return write_valid_files(warehouse, lines)
    snapshots = write_accepted_lines(warehouse, lines)
    if on_bad_line == OnBadLine.FAIL and (
        bad_line_count := snapshots[QUARANTINE].row_count
    ):
        line = snapshots[QUARANTINE].read(warehouse.spark).first()
        warehouse.release(snapshots.values())
        raise BadLineError(
            f"{bad_line_count} bad line(s), such as in {line.upload}/{line.file_name} ({line.reason}): {line.line_text}"
        )
    return snapshots


def load_uploads(
    source: CsvSource,
    warehouse: Warehouse,
    formats: Mapping[TableSpec, CsvFormat | None] | None = None,
    on_bad_line: OnBadLine = OnBadLine.QUARANTINE,
) -> None:
    """Create or replace staging tables and their quarantined lines from a source's files in a single commit.

    `formats` specifies the tables to load; a format of None selects the source's default. If `formats` is omitted,
    all six tables are loaded in their standard upload formats.
    """
    if is_streamed(warehouse):
        raise WarehouseError(
            f"A stream fills the staging tables of {warehouse.database}; load into another database."
        )
    snapshots = write_uploads(source, warehouse, formats, on_bad_line)
    if formats and QUARANTINE in warehouse.tables:
        retained = warehouse.read(QUARANTINE).filter(
            ~F.col("file_name").isin([table.file_name for table in formats])
        )
        snapshots[QUARANTINE] = snapshots[QUARANTINE].plus(
            warehouse.write(QUARANTINE, retained)
        )
    warehouse.publish(snapshots, drop=[LOAD_REPORT])


def recover_quarantined_lines(
    warehouse: Warehouse, csv_format: CsvFormat = DEFAULT_FORMAT
) -> dict[TableSpec, int]:
    """Reparse quarantined lines with another format, move the valid ones to staging and return counts per table.

    Staging and quarantine are committed atomically, so an interrupted or repeated run cannot lose or duplicate rows.
    Lines with malformed quoting stay quarantined: no format fixes them, and they may be fragments of a longer record.
    """
    if LOAD_REPORT in warehouse.tables:
        raise WarehouseError(
            "These files were loaded whole or not at all, so single lines of them cannot be retried."
        )
    quarantine = warehouse.read(QUARANTINE)
    lines = quarantine.withColumns(
        {"is_first": F.lit(False), "fragment": F.col("reason") == "quoting"}
    ).drop("reason")
    # A line cannot be recovered if a build has dropped its staging table.
    targets = [table for table in STAGING_TABLES if table.name in warehouse.tables]
    if not targets:
        raise WarehouseError(
            f"Database {warehouse.database} has no staging tables to add lines to."
        )
    reparsed = {
        table: parse_lines(
            lines.filter(F.col("file_name") == table.file_name), table, csv_format
        )
        for table in targets
    }
    is_valid = F.col("reason").isNull()
    remaining = [
        df.filter(~is_valid).select(quarantine.columns) for df in reparsed.values()
    ]
    remaining.append(
        quarantine.filter(
            ~F.col("file_name").isin([table.file_name for table in targets])
        )
    )
    recovered = {
        table.name: df.filter(is_valid).select(table.columns)
        for table, df in reparsed.items()
    }
    snapshots = warehouse.write_all({**recovered, QUARANTINE: union_all(remaining)})
    if snapshots[QUARANTINE].row_count < warehouse.snapshot(QUARANTINE).row_count:
        appended = {
            name: warehouse.appended(name, snapshots[name]) for name in recovered
        }
        warehouse.publish({**appended, QUARANTINE: snapshots[QUARANTINE]})
    warehouse.release(snapshots.values())
    return {table: snapshots[table.name].row_count for table in targets}
