"""Tests for network analyses on inputs that break naive plans: long chains, very large casts and hot person keys."""

import random
from decimal import Decimal
from itertools import product

import pytest

from reelmart import session
from reelmart.analytics import facts
from reelmart.network import partners, reach, similar_films, sql
from reelmart.operators import graph
from reelmart.sources.catalogue import Catalogue
from reelmart.storage.scratch import write_scratch
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write casts and directing teams of varied sizes, sampled from a small pool so that they overlap heavily."""
    rng = random.Random(8)
    people = [f"p{i}" for i in range(120)]
    sizes = [110, 100, 90, 45, 40, 20, 18, 12, 9, 9] + [
        rng.randint(1, 6) for _ in range(60)
    ]
    tables = {
        "role_mapping_staging": [
            (f"m{film}", person, "actor")
            for film, size in enumerate(sizes)
            for person in rng.sample(people, size)
        ],
        "director_mapping_staging": [
            (f"m{film}", person)
            for film, size in enumerate(sizes)
            for person in rng.sample(people[:40], size // 3)
        ],
        "ratings_staging": [
            (f"m{film}", Decimal(film % 12), 1, 1) for film in range(len(sizes))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize("crowd", [1, 8, 64])
def test_skew_threshold_does_not_affect_results(spark, crowded_data, crowd):
    catalogue = Catalogue.read(spark, crowded_data)
    assert_matches_sql(
        partners.find_top_costars(catalogue.cast, crowd=crowd),
        crowded_data,
        sql.FREQUENT_COSTARS,
    )
    assert_matches_sql(
        partners.find_partnerships(catalogue, crowd=crowd),
        crowded_data,
        sql.DIRECTOR_PERFORMER_PARTNERSHIPS,
    )


def test_similar_teams_match_sql_with_skewed_team_sizes(spark, crowded_data):
    pairs_df = similar_films.find_similar_teams(Catalogue.read(spark, crowded_data))
    assert not pairs_df.isEmpty()
    assert_matches_sql(pairs_df, crowded_data, sql.SIMILAR_FILMS_BY_CREDITS)


def test_top_costars_avoid_pair_explosion_on_large_casts(spark):
    cast_df = spark.range(100_000).selectExpr(
        "concat('m', id % 2) AS movie_id", "lpad(id div 2, 6, '0') AS name_id"
    )
    costars_df = partners.find_top_costars(cast_df)
    assert_rows_equal(
        costars_df.groupBy("costar_id", "shared_films").count(),
        [
            ("000000", 2, 49_999),
            ("000001", 2, 49_999),
            ("000002", 2, 49_999),
            ("000003", 2, 3),
        ],
    )


def test_person_in_every_film_adds_no_candidate_pairs_but_counts_towards_similarity(
    spark, tmp_path
):
    teams = {
        f"m{film:05}": ["everyone", f"a{film // 2}", f"b{film // 2}", f"c{film}"]
        for film in range(40_000)
    }
    cast = [(film, person, "actor") for film, team in teams.items() for person in team]
    pairs_df = similar_films.find_similar_teams(
        Catalogue.read(spark, write_tables(tmp_path, {"role_mapping_staging": cast}))
    )
    assert_rows_equal(
        pairs_df,
        [(f"m{film:05}", f"m{film + 1:05}", 3, 0.6) for film in range(0, 40_000, 2)],
    )


def test_long_chains_form_one_component_each(spark, tmp_path):
    links = product("ab", range(600), (0, 1))
    cast = [
        (f"{chain}{link}", f"{chain}{link + offset:04}", None)
        for chain, link, offset in links
    ]
    data = write_tables(
        tmp_path,
        {"role_mapping_staging": [*cast, ("solo", "z", None), (None, "nobody", None)]},
    )
    expected = [
        (f"{chain}{link:04}", f"{chain}0000", 601)
        for chain in "ab"
        for link in range(601)
    ]
    assert_rows_equal(
        reach.circles(Catalogue.read(spark, data)), [*expected, ("z", "z", 1)]
    )


def test_shortest_distances_and_connected_components_on_small_graph(spark):
    pairs = [
        (f"g{link}", f"p{link + offset}") for link in (0, 1, 2, 7) for offset in (0, 1)
    ]
    memberships_df = spark.createDataFrame(
        [*pairs, ("p9", "p9")], "group string, member string"
    )
    source_df = spark.createDataFrame([("p1",)], "member string")
    distances = {"p0": 1, "p1": 0, "p2": 1, "p3": 2, "p7": None, "p8": None, "p9": None}
    assert_rows_equal(
        graph.shortest_distances(memberships_df, source_df), distances.items()
    )

    components = {}
    for member, label in collect_rows(graph.connected_components(memberships_df)):
        components.setdefault(label, []).append(member)
    assert sorted(map(sorted, components.values())) == [
        ["p0", "p1", "p2", "p3"],
        ["p7", "p8"],
        ["p9"],
    ]


def test_bfs_writes_reachable_members_once_and_skips_unreachable_members(
    spark, monkeypatch
):
    chain_df = spark.range(24).selectExpr(
        "concat('g', id div 2) AS group", "concat('p', (id + 1) div 2) AS member"
    )
    large_group_df = spark.range(3_000).selectExpr(
        "'g11' AS group", "concat('extra', id) AS member"
    )
    unreachable_df = spark.range(2_000).selectExpr(
        "concat('far', id div 4)", "concat('stranger', id)"
    )
    writes = []

    def write_scratch_spy(df, label):
        writes.append((label, (snapshot := write_scratch(df, label)).row_count))
        return snapshot

    monkeypatch.setattr(graph, "write_scratch", write_scratch_spy)
    result_df = graph.shortest_distances(
        chain_df.union(large_group_df).union(unreachable_df),
        chain_df.filter("member = 'p0'"),
    )
    assert_rows_equal(
        result_df.groupBy("distance").count(),
        [*[(hop, 1) for hop in range(12)], (12, 3_001), (None, 2_000)],
    )
    assert [label for label, _ in writes[:3]] == ["graph", "degrees", "degrees"]
    assert [row_count for _, row_count in writes[3:]] == [*[1] * 12, 3_001, 0]


def test_distances_are_null_without_directors(spark, tmp_path):
    data = write_tables(
        tmp_path, {"role_mapping_staging": [("m1", "p1", None), ("m1", "p2", None)]}
    )
    assert_rows_equal(
        reach.compute_degrees_of_separation(Catalogue.read(spark, data)),
        [("p1", None), ("p2", None)],
    )


def test_salting_hot_key_does_not_affect_pagerank(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "LEAST_ROWS_PER_TASK", 1)
    cast = [
        (f"m{film}", person, None)
        for film in range(60)
        for person in ("hot", f"p{film % 7}", f"m{film // 9}")
    ]
    data = write_tables(tmp_path, {"role_mapping_staging": cast})
    memberships_df = facts.credits(Catalogue.read(spark, data).cast).toDF(
        "group", "member"
    )
    assert_rows_equal(
        graph.pagerank(memberships_df, 20, list_length=2),
        fetch_sql_rows(data, sql.PEOPLE_INFLUENCE),
    )
