"""Table snapshots backed by immutable Parquet directories."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.storage import files

# This codec compresses IDs and repeated keys much better than Spark's default.
COMPRESSION = "zstd"


def observe_count(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a getter for the count of rows matching `condition`, to call after writing."""
    observation = Observation()
    return (
        df.observe(observation, F.count_if(condition).alias("rows")),
        lambda: observation.get["rows"],
    )


def partition_for_key(key: Column | str, num_partitions: int) -> Column:
    """Return the hash partition ID for a key.

    Uses xxhash64 because reusing Spark's shuffle hash would concentrate each partition in a few tasks.
    """
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


def part_name(part: int) -> str:
    return f"part={part}"


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table. Appending adds a directory without modifying existing ones.

    If `part_key` is set, there is one directory per `partition_for_key` value of that column, in partition order.
    """

    folders: tuple[str, ...]
    schema: StructType
    row_count: int
    part_key: str | None = None

    @classmethod
    def write(cls, df: DataFrame, path: str) -> "Snapshot":
        observed_df, get_row_count = observe_count(df, F.lit(True))
        observed_df.write.parquet(path, compression=COMPRESSION)
        return cls((path,), df.schema.toNullable(), get_row_count())

    @classmethod
    def write_parts(
        cls, df: DataFrame, path: str, part_key: str, num_partitions: int
    ) -> "Snapshot":
        observed_df, get_row_count = observe_count(df, F.lit(True))
        partitioned_df = observed_df.withColumn(
            "part", partition_for_key(part_key, num_partitions)
        )
        partitioned_df.write.parquet(path, partitionBy="part", compression=COMPRESSION)
        folders = tuple(
            files.make_folder(df.sparkSession, f"{path}/{part_name(i)}")
            for i in range(num_partitions)
        )
        return cls(folders, df.schema.toNullable(), get_row_count(), part_key)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*self.folders)

    def plus(self, other: "Snapshot") -> "Snapshot":
        if not other.row_count:
            return self
        return Snapshot(
            self.folders + other.folders, self.schema, self.row_count + other.row_count
        )

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: dict) -> "Snapshot":
        return cls(
            **entry
            | {
                "folders": tuple(entry["folders"]),
                "schema": StructType.fromJson(entry["schema"]),
            }
        )
