"""Streaming ingestion of CSV uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.joins import union_all
from reelmart.sources.csv_source import (
    CsvFormat,
    CsvSource,
    source_file_columns,
    read_files,
)
from reelmart.sources.loading import (
    LOADED_FILES,
    QUARANTINE,
    is_streamed,
    write_accepted_lines,
)
from reelmart.sources.schemas import STAGING_TABLES, TableSpec
from reelmart.storage import files
from reelmart.storage.parquet import Snapshot
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming.sink import Pace, publish_batches

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_upload_stream(
    warehouse: Warehouse, source_folder: str, config: Pace = Pace()
) -> StreamingQuery:
    """Append each new file's lines to the six staging tables or the quarantine, using the batch load's validation rules.

    The stream contains only file metadata. File contents are read in each micro-batch and written directly to the tables.
    """
    spark = warehouse.spark

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        new_files = warehouse.write(LOADED_FILES, batch_df)
        paths_by_file_name = dict(
            new_files.read(spark)
            .groupBy("file_name")
            .agg(F.collect_list("path"))
            .collect()
        )

        def parse_table_files(table: TableSpec) -> DataFrame:
            patterns = [
                files.uri_to_escaped_glob(path)
                for path in paths_by_file_name.get(table.file_name, [])
            ]
            return read_files(spark, patterns, table, CsvFormat.of_upload(table))

        new_snapshots = write_accepted_lines(
            warehouse, {table: parse_table_files(table) for table in STAGING_TABLES}
        )
        return {
            name: warehouse.appended(name, snapshot)
            for name, snapshot in {**new_snapshots, LOADED_FILES: new_files}.items()
        }

    reader = config.reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(CsvSource(spark, source_folder).pattern(STAGING_TABLES))
    file_metadata_df = files_df.select(
        F.col("_metadata.file_path").alias("path")
    ).select(*source_file_columns(), "path")
    return publish_batches(file_metadata_df, warehouse, "uploads", write_batch, config)


def get_upload_totals(warehouse: Warehouse) -> DataFrame:
    """Return cumulative counts of files, loaded rows, distinct rows and rejected lines for each file name received."""
    if not is_streamed(warehouse):
        counts_ddl = (
            "file_count long, rows_loaded long, distinct_rows long, rows_rejected long"
        )
        return warehouse.spark.createDataFrame([], f"file_name string, {counts_ddl}")

    def count_staged_rows(table: TableSpec) -> DataFrame:
        row_counts_df = warehouse.read(table.name).groupBy(table.columns).count()
        return row_counts_df.select(
            F.lit(table.file_name).alias("file_name"),
            F.zeroifnull(F.sum("count")).alias("rows_loaded"),
            F.count("*").alias("distinct_rows"),
        )

    file_counts_df = (
        warehouse.read(LOADED_FILES)
        .groupBy("file_name")
        .agg(F.count_distinct("upload").alias("file_count"))
    )
    rejected_counts_df = (
        warehouse.read(QUARANTINE)
        .groupBy("file_name")
        .agg(F.count("*").alias("rows_rejected"))
    )
    totals_df = file_counts_df.join(
        union_all(map(count_staged_rows, STAGING_TABLES)), "file_name"
    ).join(rejected_counts_df, "file_name", "left")
    return totals_df.fillna(0, ["rows_rejected"])
