"""Generic data quality checks that report violations without failing the job or removing rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.grouping import aggregate_by_key
from reelmart.operators.joins import distinct_keys, union_all
from reelmart.sources.schemas import NULL_TOKENS


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, [F.col(name).isNull() for name in columns])


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `row_count`, `version_count`, `has_null` and `violates` for each key value, treating nulls as equal.

    A `version_count` of 1 means that the key's rows are identical; a higher count means that they conflict.
    """

    def count_versions(subset: DataFrame) -> DataFrame:
        versions = subset.groupBy(subset.columns).agg(F.count("*").alias("_copies"))
        if set(key) == set(subset.columns):
            version_count = F.lit(1).cast("long")
            return versions.select(
                *key,
                F.col("_copies").alias("row_count"),
                version_count.alias("version_count")
            )
        return versions.groupBy(*key).agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("version_count")
        )

    groups = aggregate_by_key(df, key, count_versions)
    return groups.withColumns(
        {
            "has_null": _any_null(key),
            "violates": _any_null(key) | (F.col("row_count") > 1),
        }
    )


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `key_groups` whose key is duplicated or contains a null."""
    return key_groups(df, key).filter("violates").drop("violates")


def missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any required column."""
    return df.filter(_any_null(required_columns))


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key value that has no parent row as `missing_key`, with its `row_count`."""
    key_counts = child.groupBy(F.col(foreign_key).alias("missing_key")).agg(
        F.count("*").alias("row_count")
    )
    return key_counts.dropna().join(
        distinct_keys(parent, parent_key, "missing_key"), "missing_key", "left_anti"
    )


def out_of_range(
    df: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return the rows whose value is outside the inclusive range, with a `problem` of `too_low` or `too_high`."""
    problem = F.when(F.col(column) < min_value, "too_low").otherwise("too_high")
    return df.filter(~F.col(column).between(min_value, max_value)).withColumn(
        "problem", problem
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every column of the given tables, including empty ones, in one scan per table.

    Counts are pre-aggregated by value, so a skewed value is reduced before the shuffle and a unique column is
    distributed across all tasks. `token_count` and `max_length` are reported for string columns only.
    """
    columns = [
        (table, name, dtype == "string")
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]

    def unpivot_table(table: str) -> DataFrame:
        string_columns = [
            F.col(name).cast("string").alias(str(position))
            for position, (source_table, name, _) in enumerate(columns)
            if source_table == table
        ]
        unpivoted = (
            tables[table].select(string_columns).unpivot([], None, "position", "value")
        )
        return unpivoted.withColumn("position", F.col("position").cast("int"))

    def get_column_metadata(index: int) -> Column:
        return F.lit([column[index] for column in columns])[F.col("position")]

    counts = (
        union_all(map(unpivot_table, tables))
        .groupBy("position", "value")
        .agg(F.count("*").alias("cells"))
    )
    positions = counts.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("cells"))))

    return (
        counts.unionByName(positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            get_column_metadata(0).alias("table_name"),
            get_column_metadata(1).alias("column_name"),
            count_where(F.lit(True)).alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.when(get_column_metadata(2), count_where(value.isin(*NULL_TOKENS))).alias(
                "token_count"
            ),
            F.when(get_column_metadata(2), F.max(F.length(value)))
            .cast("long")
            .alias("max_length"),
        )
        .drop("position")
    )
