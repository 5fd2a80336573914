"""Tests for how co-star pairs are shuffled."""

from reelmart.network import partners, sql
from reelmart.sources.catalogue import Catalogue
from tests.support import assert_matches_sql, get_physical_plan, write_tables


def test_pairs_are_partitioned_by_person_and_hot_keys_are_salted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partners, "BUSY", 10)
    cast = [
        (f"m{film}", person, None)
        for film in range(90)
        for person in ("hot", f"a{film % 17}", f"b{film % 23}")
    ]
    data_dir = write_tables(tmp_path, {"role_mapping_staging": cast})
    costars_df = partners.find_top_costars(Catalogue.read(spark, data_dir).cast)
    shuffles = [
        line
        for line in get_physical_plan(costars_df).splitlines()
        if "Exchange hashpartitioning(name_id" in line
    ]
    assert any("_salt" in line for line in shuffles) and not any(
        "partner_id" in line for line in shuffles
    )
    assert_matches_sql(costars_df, data_dir, sql.FREQUENT_COSTARS)
