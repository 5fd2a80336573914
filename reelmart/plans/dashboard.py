"""Compute the data for the five dashboard charts from the star schema and save it to the same warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import union_all
from reelmart.operators.numbering import top_per_group
from reelmart.plans.build import FACT
from reelmart.star import reports
from reelmart.storage.warehouse import Warehouse

DASHBOARD = "dashboard_reports"

# Maximum number of bars in any dashboard chart.
_MAX_RANK = 10


def publish_dashboard(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Overwrite the dashboard table with one row per report and rank. If `strict`, fail on unparseable revenue."""
    movies = warehouse.read("dim_movies")
    directors = warehouse.read("dim_directors")
    charts = {
        "top_countries": reports.countries_by_films(movies),
        "longest_movies": reports.films_by_duration(movies),
        "top_usd_revenue": reports.films_by_revenue(movies, strict=strict),
        "tallest_directors": reports.directors_by_height(directors),
        "most_prolific_directors": reports.directors_by_films(
            directors, warehouse.read(FACT)
        ),
    }
    combined_df = union_all(
        df.toDF("label", "amount").withColumn("report", F.lit(name))
        for name, df in charts.items()
    )
    ranked_df = top_per_group(
        combined_df,
        ["report"],
        [F.desc("amount"), F.asc_nulls_last("label")],
        _MAX_RANK,
    )
    return warehouse.save(
        DASHBOARD,
        ranked_df.select("report", "place", "label", "amount"),
        overwrite=True,
    )
