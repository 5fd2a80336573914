"""Replay uploads from the line archive, a table with one row per uploaded line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per restored part, so that no task has to write a whole large file.
PART_LINES = 1_000_000


def restore_uploads(
    archive: DataFrame, folder: str, part_lines: int = PART_LINES
) -> None:
    """Append the archived files to a source folder, partitioned as `upload_id=<n>/file_name=<name>/part=<n>/`.

    A part that does not contain line 1 starts with an empty line as a header placeholder, which every format skips.
    """
    partition_columns = ["upload_id", "file_name", "part"]
    not_header = F.col("line_no") != 1
    is_part_start = (
        F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(not_header, "line_no")
        )
        == 1
    )
    text = F.concat(F.when(is_part_start & not_header, "\n").otherwise(""), "line_text")
    (
        archive.withColumn("part", F.floor(F.col("line_no") / part_lines))
        .withColumn("value", text)
        .sortWithinPartitions(*partition_columns, not_header, "line_no")
        .select(*partition_columns, "value")
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(folder)
    )
