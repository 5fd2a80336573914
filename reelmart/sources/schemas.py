"""Schemas of the six catalogue files: columns in file order, maximum lengths, keys and null tokens."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Strings parsed as null by the formats that use null tokens.
NULL_TOKENS = ("NULL", "")

# Expected range of an audience rating.
LOWEST_RATING, HIGHEST_RATING = 1, 10


@dataclass(frozen=True)
class Field:
    name: str
    data_type: DataType = StringType()
    max_length: int | None = None
    required: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)


@dataclass(frozen=True)
class TableSpec:
    """A staging table and its source CSV file. The key is declared but not enforced on load."""

    name: str
    file_name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    null_tokens: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


MOVIES = TableSpec(
    name="movies_staging",
    file_name="movie.csv",
    fields=(
        Field("id", max_length=10),
        Field("title", max_length=200),
        Field("year", LongType()),
        Field("date_published", DateType()),
        Field("duration", LongType()),
        Field("country", max_length=250),
        Field("worldwide_gross_income", max_length=30),
        Field("languages", max_length=200),
        Field("production_company", max_length=200),
    ),
    key=("id",),
)

NAMES = TableSpec(
    name="names_staging",
    file_name="names.csv",
    fields=(
        Field("id", max_length=10),
        Field("name", max_length=100, required=True),
        Field("height", LongType()),
        Field("date_of_birth", DateType()),
        Field("known_for_movies", max_length=100),
    ),
    key=("id",),
    null_tokens=NULL_TOKENS,
)

RATINGS = TableSpec(
    name="ratings_staging",
    file_name="ratings.csv",
    fields=(
        Field("movie_id", max_length=10),
        Field("avg_rating", DecimalType(3, 1)),
        Field("total_votes", LongType()),
        Field("median_rating", LongType()),
    ),
    key=("movie_id",),
)

GENRES = TableSpec(
    name="genres_staging",
    file_name="genre.csv",
    fields=(Field("movie_id", max_length=10), Field("genre", max_length=50)),
    key=("movie_id", "genre"),
)

DIRECTING = TableSpec(
    name="director_mapping_staging",
    file_name="director_mapping.csv",
    fields=(Field("movie_id", max_length=10), Field("name_id", max_length=10)),
    key=("movie_id", "name_id"),
)

CAST = TableSpec(
    name="role_mapping_staging",
    file_name="role_mapping.csv",
    fields=(
        Field("movie_id", max_length=10),
        Field("name_id", max_length=10),
        Field("category", max_length=10),
    ),
    key=("movie_id", "name_id", "category"),
)

STAGING_TABLES = (MOVIES, NAMES, RATINGS, GENRES, DIRECTING, CAST)
