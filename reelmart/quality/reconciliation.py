"""Reconcile staged rows against a stored star schema. Reports dropped rows without failing or modifying data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.grouping import frequent_keys, join_by_hash
from reelmart.operators.joins import (
    flag_matches,
    distinct_keys,
    null_safe_join,
    skew_join,
    union_all,
)
from reelmart.session import LEAST_ROWS_PER_TASK, run_concurrently
from reelmart.sources.catalogue import Catalogue
from reelmart.sources.schemas import (
    CAST,
    DIRECTING,
    GENRES,
    MOVIES,
    NAMES,
    RATINGS,
    TableSpec,
)
from reelmart.star.fact import DIRECTOR_KEY, GENRE_KEY, MOVIE_KEY, ROLE_KEY
from reelmart.storage.scratch import materialize


def _copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their `row_count`, so that a heavily duplicated row is looked up only once."""
    return df.groupBy(df.columns).agg(F.count("*").alias("row_count"))


def _mark_kept(shown: DataFrame) -> DataFrame:
    return shown.distinct().withColumn("kept", F.lit(True))


def _match_staged_rows(staged: DataFrame, shown: DataFrame) -> DataFrame:
    """Return distinct staged rows with their `row_count`, flagged `kept` if they match `shown` on all its columns.

    Full-row comparisons are null-safe. Otherwise, `shown` must not contain nulls.
    """
    join_keys = shown.columns
    if join_keys == staged.columns:
        aggs = [
            F.count_if(F.col("kept").isNull()).alias("row_count"),
            F.bool_or("kept").alias("kept"),
        ]
        combined = union_all([staged, shown.withColumn("kept", F.lit(True))])
        return combined.groupBy(join_keys).agg(*aggs).filter(F.col("row_count") > 0)

    # Non-skewed keys are joined and counted in one shuffle. Hot keys are pre-aggregated, so they need two.
    hot_keys = frequent_keys(staged, join_keys, LEAST_ROWS_PER_TASK)
    non_skewed = (
        staged
        if hot_keys is None
        else join_by_hash(staged, join_keys, hot_keys, "left_anti")
    )
    compared = _copies(non_skewed.join(_mark_kept(shown), join_keys, "left"))
    if hot_keys is None:
        return compared
    hot_staged, hot_target = (
        join_by_hash(df, join_keys, hot_keys, "left_semi") for df in (staged, shown)
    )
    return compared.unionByName(
        null_safe_join(_copies(hot_staged), _mark_kept(hot_target), join_keys, "left")
    )


def _sum_row_counts(df: DataFrame, *group_by: Column | str) -> DataFrame:
    return df.groupBy(*group_by).agg(
        *[F.sum(name).alias(name) for name in ("row_count", "distinct_rows")]
    )


def _tag_with_table(table: TableSpec, df: DataFrame) -> DataFrame:
    return df.withColumns({"table_name": F.lit(table.name), "distinct_rows": F.lit(1)})


def _count_outcomes(df: DataFrame, reasons: dict[str, Column]) -> DataFrame:
    """Count rows by outcome: `kept`, or else the first of the `reasons` that applies."""
    cases = [
        F.when(condition, name)
        for name, condition in {"kept": F.col("kept"), **reasons}.items()
    ]
    return _sum_row_counts(
        df, "table_name", F.coalesce(*cases, F.lit("unexplained")).alias("outcome")
    )


def _film_outcomes(catalogue: Catalogue, dim_movies: DataFrame) -> DataFrame:
    df = _match_staged_rows(
        catalogue.movies.select(MOVIES.columns), dim_movies.toDF(*MOVIES.columns)
    )
    return _count_outcomes(
        _tag_with_table(MOVIES, df), {"null_key": F.col("id").isNull()}
    )


def _person_outcomes(
    catalogue: Catalogue, dim_directors: DataFrame, dim_roles: DataFrame
) -> DataFrame:
    person_ids = (
        dim_directors.select("director_id")
        .union(dim_roles.select("role_id"))
        .toDF("id")
        .dropna()
    )
    df = _match_staged_rows(catalogue.names.select(NAMES.columns), person_ids)
    return _count_outcomes(
        _tag_with_table(NAMES, df),
        {"null_key": F.col("id").isNull(), "uncredited": F.lit(True)},
    )


def _count_dropped_rows(
    catalogue: Catalogue, table: TableSpec, shown: DataFrame
) -> DataFrame:
    """Materialize a table's dropped row counts per film and person, plus a single total for the `kept` rows.

    A rating or link is kept if its first two columns, the film and the value, match a fact table pair in `shown`.
    """
    join_keys = table.columns[:2]
    staged = catalogue[table].select(table.columns)
    shown = shown.toDF(*join_keys).dropna(
        subset=[name for name in join_keys if name in table.key]
    )
    if join_keys[1] in table.key:
        df = _match_staged_rows(staged, shown)
    else:
        df = null_safe_join(_copies(staged), _mark_kept(shown), join_keys, "left")
    diagnostics = {
        "null_key": F.col("movie_id").isNull()
        | F.col(join_keys[1]).isNull() & F.lit(join_keys[1] in table.key),
        "movie_id": F.col("movie_id"),
        "name_id": (
            F.col("name_id") if "name_id" in join_keys else F.lit(None).cast("string")
        ),
    }
    diagnostic_columns = [
        F.when(F.col("kept").isNull(), expr).alias(name)
        for name, expr in diagnostics.items()
    ]
    return materialize(
        _sum_row_counts(
            _tag_with_table(table, df), "table_name", "kept", *diagnostic_columns
        ),
        "losses",
    )


def _fact_outcomes(
    catalogue: Catalogue, shown: dict[TableSpec, DataFrame]
) -> DataFrame:
    """Count rating and link outcomes. Only dropped rows need a reason lookup, which runs once across all tables."""
    jobs = {
        table: partial(_count_dropped_rows, catalogue, table, pairs)
        for table, pairs in shown.items()
    }
    df = union_all(run_concurrently(catalogue.movies.sparkSession, jobs).values())
    known_films = catalogue.movies.select(
        F.col("id").alias("movie_id"), F.lit(True).alias("known_film")
    )
    rated_films = catalogue.ratings.select("movie_id", F.lit(True).alias("rated_film"))
    flags = [F.bool_or(name).alias(name) for name in ("known_film", "rated_film")]
    df = skew_join(
        df,
        union_all([known_films, rated_films]).groupBy("movie_id").agg(*flags),
        "movie_id",
        "left",
    )
    df = flag_matches(
        df, distinct_keys(catalogue.names, "id", "name_id"), "known_person"
    )
    reasons = {
        "null_key": F.col("null_key"),
        "unknown_film": F.col("known_film").isNull(),
        "unrated_film": F.col("rated_film").isNull(),
        "unknown_person": F.col("name_id").isNotNull() & ~F.col("known_person"),
    }
    return _count_outcomes(df, reasons)


def staged_row_outcomes(
    catalogue: Catalogue, read_star_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Count, per staging table, the rows that reached the star schema and the rows dropped for each reason.

    The reasons are `null_key`, `uncredited`, `unknown_film`, `unrated_film` and `unknown_person`. Any other dropped
    row is `unexplained`, which means that the star schema was not built from this catalogue or is corrupted.
    """
    fact = read_star_table("fact_ratings")
    genre_keys = fact.select(MOVIE_KEY, F.col(GENRE_KEY).alias("genre_id")).distinct()
    fact_pairs = {
        RATINGS: fact.select(MOVIE_KEY, "rating"),
        GENRES: genre_keys.join(read_star_table("dim_genres"), "genre_id").select(
            MOVIE_KEY, "genre"
        ),
        DIRECTING: fact.select(MOVIE_KEY, DIRECTOR_KEY),
        CAST: fact.select(MOVIE_KEY, ROLE_KEY),
    }
    return union_all(
        [
            _film_outcomes(catalogue, read_star_table("dim_movies")),
            _person_outcomes(
                catalogue,
                read_star_table("dim_directors"),
                read_star_table("dim_roles"),
            ),
            _fact_outcomes(catalogue, fact_pairs),
        ]
    )
