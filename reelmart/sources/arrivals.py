"""Pre-load check of which of the six expected files are present in each upload of a source folder."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.parsing import percent_decode
from reelmart.sources.csv_source import FILE_NAMES, CsvSource, read_lines
from reelmart.sources.schemas import STAGING_TABLES
from reelmart.storage import files
from reelmart.storage.scratch import materialize

# The folder name that Spark uses for an empty partition value.
_EMPTY_NAME = "__HIVE_DEFAULT_PARTITION__"


def _upload_and_file_columns(source: CsvSource) -> list[Column]:
    """Extract `upload` and `file_name` from `path`. Root-level files use the source folder's name as their upload."""
    depth = sum(map(bool, files.qualify_path(source.spark, source.folder).split("/")))
    segments = F.array_remove(F.split("path", "/"), "")
    root, first, second = (
        percent_decode(F.get(segments, depth + offset)) for offset in (-1, 0, 1)
    )
    at_root = second.isNull() | first.rlike(rf"\A(?:{FILE_NAMES})(?:\.gz)?\z")
    upload = F.when(at_root, root).otherwise(first)
    name = F.when(at_root, first).otherwise(second)
    restored_name = percent_decode(
        F.regexp_replace(name, rf"\Afile_name=(?:{_EMPTY_NAME}\z)?", "")
    )
    name_without_gz = F.regexp_replace(name, rf"\A({FILE_NAMES})\.gz\z", "$1")
    return [
        F.regexp_replace(upload, r"\Aupload_id=", "").alias("upload"),
        F.when(name.startswith("file_name="), restored_name)
        .otherwise(name_without_gz)
        .alias("file_name"),
    ]


def file_arrivals(source: CsvSource) -> DataFrame:
    """Return the `status` and `data_lines` for each `upload` and `file_name` that is expected or found.

    The status is `missing`, `unexpected`, `empty` (nothing but a header and empty lines) or `arrived`.
    """
    spark = source.spark
    expected_names = [table.file_name for table in STAGING_TABLES]
    is_data = (F.col("line_text") != "") & ~F.col("is_first")
    line_counts = (
        read_lines(spark, [source.folder])
        .groupBy("path")
        .agg(F.count_if(is_data).alias("data_lines"))
    )
    # Zero-byte files have no lines, so they appear only in Spark's file listing.
    paths = spark.read.text(source.folder, recursiveFileLookup=True).inputFiles()
    listing = spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    ).withColumn("data_lines", F.lit(0))
    total = F.sum("data_lines").alias("data_lines")
    found = materialize(
        line_counts.union(listing).groupBy(_upload_and_file_columns(source)).agg(total),
        "found_files",
    )

    expected = (
        found.select("upload")
        .distinct()
        .withColumn("file_name", F.explode(F.lit(expected_names)))
    )
    status = (
        F.when(F.col("data_lines").isNull(), "missing")
        .when(~F.col("file_name").isin(expected_names), "unexpected")
        .when(F.col("data_lines") == 0, "empty")
        .otherwise("arrived")
    )
    joined = found.join(expected, ["upload", "file_name"], "full")
    return joined.select("upload", "file_name", status.alias("status"), "data_lines")
