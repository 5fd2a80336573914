"""Connectivity and centrality of people linked by shared films, across directing and cast credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics import facts
from reelmart.operators import graph
from reelmart.operators.grouping import aggregate_by_key
from reelmart.operators.joins import skew_join, union_all
from reelmart.sources.catalogue import Catalogue
from reelmart.storage.scratch import materialize

INFLUENCE_ITERATIONS = 20
# Approximate memory footprint of an id pair relative to a typical row.
_PAIR_WEIGHT = 1 / 3


def _get_distinct_memberships(catalogue: Catalogue) -> DataFrame:
    """Deduplicate credits. Duplicates are rare, so map-side aggregation of a whole input split would only spill."""
    pairs = union_all(
        df.select("movie_id", "name_id") for df in (catalogue.directing, catalogue.cast)
    )
    return aggregate_by_key(pairs, pairs.columns, facts.credits, _PAIR_WEIGHT).toDF(
        "group", "member"
    )


def circles(catalogue: Catalogue) -> DataFrame:
    """Return each person's connected component, identified by its smallest person id, and the component's size."""
    labels = materialize(
        graph.connected_components(_get_distinct_memberships(catalogue)), "components"
    )
    components = labels.groupBy("component").agg(
        F.min("member").alias("component_id"), F.count("*").alias("component_size")
    )
    people = skew_join(labels, components, "component")
    return people.select(
        F.col("member").alias("name_id"), "component_id", "component_size"
    )


def compute_degrees_of_separation(catalogue: Catalogue) -> DataFrame:
    """Return each person's distance in shared films from the director with the most films, or null if unreachable."""
    film_counts = (
        facts.credits(catalogue.directing)
        .groupBy(F.col("name_id").alias("member"))
        .count()
    )
    top_director = film_counts.orderBy(F.desc("count"), "member").limit(1)
    return graph.shortest_distances(
        _get_distinct_memberships(catalogue), top_director
    ).toDF("name_id", "distance")


def compute_influence(
    catalogue: Catalogue, iterations: int = INFLUENCE_ITERATIONS
) -> DataFrame:
    """Return each person's PageRank in the bipartite graph of films and people."""
    return graph.pagerank(_get_distinct_memberships(catalogue), iterations).toDF(
        "name_id", "film_count", "score"
    )
