"""Inputs for all jobs: the staged catalogue and its incremental updates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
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

_CHANGE_FIELDS = [
    StructField("update_id", LongType()),
    StructField("changed_at", TimestampNTZType()),
    StructField("delivered_on", DateType()),
]
_LINK_FIELDS = [
    StructField(name, StringType())
    for name in ("bridge", "movie_id", "genre", "name_id", "category")
]

SCHEMAS = {
    **{table.name: table.schema for table in STAGING_TABLES},
    "movie_updates": StructType(_CHANGE_FIELDS + MOVIES.schema.fields),
    "name_updates": StructType(_CHANGE_FIELDS + NAMES.schema.fields),
    "rating_updates": StructType(_CHANGE_FIELDS + RATINGS.schema.fields),
    "mapping_updates": StructType(_CHANGE_FIELDS + _LINK_FIELDS),
    "csv_lines": StructType(
        [
            StructField("line_id", LongType()),
            StructField("upload_id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("line_text", StringType()),
        ]
    ),
}

DELIVERY_TABLES = ("movie_updates", "name_updates", "rating_updates", "mapping_updates")

# The `bridge` value that identifies each link table in `mapping_updates`.
BRIDGES = {GENRES: "genre", DIRECTING: "director", CAST: "role"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class Catalogue:
    """Storage-independent access to the six staging tables. Each is opened lazily on first access."""

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]):
        self._open_table = open_table
        self._opened: dict[TableSpec, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        return cls(lambda table: read_table(spark, data_dir, table.name))

    def __getitem__(self, table: TableSpec) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    @property
    def movies(self) -> DataFrame:
        return self[MOVIES]

    @property
    def names(self) -> DataFrame:
        return self[NAMES]

    @property
    def ratings(self) -> DataFrame:
        return self[RATINGS]

    @property
    def genres(self) -> DataFrame:
        return self[GENRES]

    @property
    def directing(self) -> DataFrame:
        return self[DIRECTING]

    @property
    def cast(self) -> DataFrame:
        return self[CAST]


@dataclass(frozen=True)
class Deliveries:
    """Change feeds for the catalogue. Records may be duplicated, late or out of order; there are no deletes."""

    open_table: Callable[[str], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        return cls(lambda name: read_table(spark, data_dir, name))

    @property
    def movies(self) -> DataFrame:
        return self.open_table("movie_updates")

    @property
    def names(self) -> DataFrame:
        return self.open_table("name_updates")

    @property
    def ratings(self) -> DataFrame:
        return self.open_table("rating_updates")

    def links(self, table: TableSpec) -> DataFrame:
        """Return the updates for one link table, projected to its columns."""
        return (
            self.open_table("mapping_updates")
            .filter(F.col("bridge") == BRIDGES[table])
            .select(table.columns)
        )
