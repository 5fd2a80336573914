"""Tests for the lookup cost of reconciling staged rows."""

from reelmart.operators.joins import flag_matches
from reelmart.plans import queries as plans
from reelmart.plans.sql import RECONCILE_STAR
from reelmart.quality import reconciliation
from tests.support import assert_matches_sql, fetch_sql_rows


def test_looks_up_only_dropped_rows_and_counts_hot_keys_correctly(
    spark, rough_data, monkeypatch
):
    lookup_counts = []

    def flag_matches_spy(df, keys, flag):
        if flag == "known_person":
            lookup_counts.append(df.count())
        return flag_matches(df, keys, flag)

    monkeypatch.setattr(reconciliation, "flag_matches", flag_matches_spy)
    monkeypatch.setattr(reconciliation, "LEAST_ROWS_PER_TASK", 2)
    assert_matches_sql(
        plans.reconcile_star(spark, rough_data), rough_data, RECONCILE_STAR
    )
    ((credit_count,),) = fetch_sql_rows(
        rough_data, "SELECT count(*) FROM role_mapping_staging"
    )
    assert 0 < sum(lookup_counts) < credit_count / 2
