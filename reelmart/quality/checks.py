"""Apply the declared data quality rules to all catalogue and star schema tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import release_year
from reelmart.functions.money import revenue_parse_status, usd_amount
from reelmart.operators.grouping import aggregate_by_key
from reelmart.operators.joins import distinct_keys, union_all
from reelmart.quality import rules
from reelmart.sources.catalogue import DELIVERY_TABLES, Catalogue, Deliveries
from reelmart.sources.csv_source import CsvFormat, failing_fields, split_fields
from reelmart.sources.schemas import (
    HIGHEST_RATING,
    LOWEST_RATING,
    MOVIES,
    NAMES,
    RATINGS,
    STAGING_TABLES,
    TableSpec,
)
from reelmart.star.fact import FOREIGN_KEYS

# Maps each foreign key column, in any staging table, to its rule name and the parent table whose id it references.
STAGING_FOREIGN_KEYS = {
    "movie_id": ("film_key", MOVIES),
    "name_id": ("person_key", NAMES),
}

_MAX_KEY_COLUMNS = max(len(table.key) for table in STAGING_TABLES)


def primary_key_violations(catalogue: Catalogue) -> DataFrame:
    """Return the primary keys that are duplicated or contain nulls in the six staging tables."""

    def find_violations(table: TableSpec) -> DataFrame:
        key_cols = [F.col(name) for name in table.key] + [F.lit(None)] * (
            _MAX_KEY_COLUMNS - len(table.key)
        )
        return rules.key_violations(catalogue[table], table.key).select(
            F.lit(table.name).alias("table_name"),
            *[
                key_col.cast("string").alias(f"key_{index}")
                for index, key_col in enumerate(key_cols, 1)
            ],
            "row_count",
            "version_count",
            "has_null",
        )

    return union_all(map(find_violations, STAGING_TABLES))


def _child_tables(column: str) -> list[TableSpec]:
    return [table for table in STAGING_TABLES if column in table.columns]


def _count_foreign_key_references(catalogue: Catalogue, column: str) -> DataFrame:
    """Return each key value with an `orphan` flag and a row count column named after each child table.

    The parent and child tables are unioned and aggregated together, which avoids joins and shuffles the parent once.
    """
    _, parent = STAGING_FOREIGN_KEYS[column]
    children = _child_tables(column)
    key_dfs = [
        catalogue[parent].select("id"),
        *[catalogue[table].select(column) for table in children],
    ]
    combined_df = union_all(
        df.toDF("value").withColumn("side", F.lit(index))
        for index, df in enumerate(key_dfs)
    )
    agg_exprs = [
        (F.col("value").isNotNull() & (F.min("side") > 0)).alias("orphan"),
        *[
            F.count_if(F.col("side") == index).alias(table.name)
            for index, table in enumerate(children, 1)
        ],
    ]
    return aggregate_by_key(
        combined_df, ["value"], lambda df: df.groupBy("value").agg(*agg_exprs)
    )


def foreign_key_violations(catalogue: Catalogue) -> DataFrame:
    """Return the orphaned movie and person keys in the staged ratings and bridge tables."""
    return union_all(
        _count_foreign_key_references(catalogue, column)
        .filter("orphan")
        .unpivot(
            "value",
            [table.name for table in _child_tables(column)],
            "table_name",
            "row_count",
        )
        .filter(F.col("row_count") > 0)
        .select(
            "table_name",
            F.lit(column).alias("column_name"),
            F.col("value").alias("missing_key"),
            "row_count",
        )
        for column in STAGING_FOREIGN_KEYS
    )


def ratings_out_of_range(ratings: DataFrame) -> DataFrame:
    return rules.out_of_range(ratings, "avg_rating", LOWEST_RATING, HIGHEST_RATING)


def quality_summary(catalogue: Catalogue) -> DataFrame:
    """Return `row_count` and `failed_rows` for each staging table and rule, including rules with no failures."""

    def build_metrics(
        table: TableSpec, rule: str, row_count: Column, is_violation: Column
    ) -> Column:
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(rule).alias("rule_name"),
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_violation, row_count))).alias("failed_rows"),
        )

    def aggregate_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
        return df.agg(F.array(*metrics).alias("scores")).select(F.inline("scores"))

    is_out_of_range = ~F.col("avg_rating").between(LOWEST_RATING, HIGHEST_RATING)
    results = [
        aggregate_metrics(
            catalogue.ratings,
            build_metrics(RATINGS, "rating_range", F.lit(1), is_out_of_range),
        )
    ]
    for table in STAGING_TABLES:
        groups = rules.key_groups(catalogue[table].select(*table.key), table.key)
        results.append(
            aggregate_metrics(
                groups,
                build_metrics(
                    table, "primary_key", F.col("row_count"), F.col("violates")
                ),
            )
        )
    for column, (rule, _) in STAGING_FOREIGN_KEYS.items():
        metrics = [
            build_metrics(table, rule, F.col(table.name), F.col("orphan"))
            for table in _child_tables(column)
        ]
        results.append(
            aggregate_metrics(
                _count_foreign_key_references(catalogue, column), *metrics
            )
        )
    return union_all(results)


def archived_field_violations(archive_df: DataFrame) -> DataFrame:
    """Return the fields in the archived CSV lines that violate a type, length or not-null constraint."""
    data_lines = archive_df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))

    def find_violations(table: TableSpec) -> DataFrame:
        fields = split_fields(
            data_lines.filter(F.col("file_name") == table.file_name), table
        )
        return failing_fields(
            fields, table, CsvFormat.of_upload(table), keep=["line_id", "file_name"]
        )

    return union_all(map(find_violations, STAGING_TABLES))


def release_year_conflicts(movies: DataFrame) -> DataFrame:
    """Return the movies whose year differs between the movie dimension and the date dimension."""
    years_df = movies.select(
        F.col("id").alias("movie_id"),
        F.col("year").alias("stated_year"),
        "date_published",
        release_year(),
    )
    return years_df.filter(F.col("stated_year") != F.col("release_year")).distinct()


def parse_gross_income(movies: DataFrame) -> DataFrame:
    """Return each movie's raw gross income with its USD amount and a parse status that explains missing amounts."""
    gross_income = F.col("worldwide_gross_income")
    income_df = movies.select(F.col("id").alias("movie_id"), gross_income).distinct()
    return income_df.withColumns(
        {
            "status": revenue_parse_status(gross_income),
            "revenue": usd_amount(gross_income),
        }
    )


def count_delivery_delays(deliveries: Deliveries) -> DataFrame:
    """Count distinct changes and redelivered duplicates by delivery table and delay in days."""
    delay_days = (
        F.datediff("delivered_on", F.to_date("changed_at"))
        .cast("long")
        .alias("delay_days")
    )
    updates_df = union_all(
        deliveries.open_table(name).select(
            F.lit(name).alias("table_name"), delay_days, "update_id"
        )
        for name in DELIVERY_TABLES
    )
    change_count = F.count_distinct("update_id")
    return updates_df.groupBy("table_name", "delay_days").agg(
        change_count.alias("change_count"),
        (F.count("*") - change_count).alias("redelivered_count"),
    )


def fact_key_coverage(
    fact_df: DataFrame, read_dimension: Callable[[str], DataFrame]
) -> DataFrame:
    """For each foreign key, count fact rows with null or orphaned keys, and used and unused dimension members."""

    def compute_coverage(column: str) -> DataFrame:
        table, key = FOREIGN_KEYS[column]
        reference_counts = fact_df.groupBy(F.col(column).alias("key")).agg(
            F.count("*").alias("uses")
        )
        dimension_keys = distinct_keys(read_dimension(table), key, "key").withColumn(
            "member", F.lit(True)
        )
        is_member = F.col("member").isNotNull()
        is_used = F.col("uses").isNotNull()
        is_null = F.col("key").isNull()
        return reference_counts.join(dimension_keys, "key", "full").select(
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum("uses")).alias("fact_rows"),
            F.zeroifnull(F.sum(F.when(is_null, F.col("uses")))).alias("null_keys"),
            F.zeroifnull(F.sum(F.when(~is_null & ~is_member, F.col("uses")))).alias(
                "dangling_keys"
            ),
            F.count_if(is_member & is_used).alias("used_members"),
            F.count_if(is_member & ~is_used).alias("unused_members"),
        )

    return union_all(map(compute_coverage, FOREIGN_KEYS))
