"""Tests for the input catalogue used to refresh a stored fact table."""

import pytest

from reelmart.plans import queries as plans
from reelmart.plans import refresh
from tests.support import get_physical_plan, write_tables


def test_film_and_rating_updates_are_merged_once(spark, tmp_path, monkeypatch):
    def raise_with_plans(_warehouse, catalogue, *_):
        raise InterruptedError(
            get_physical_plan(catalogue.movies) + get_physical_plan(catalogue.ratings)
        )

    monkeypatch.setattr(refresh, "write_fact", raise_with_plans)
    with pytest.raises(InterruptedError) as exc_info:
        plans.refresh_fact_ratings(spark, write_tables(tmp_path, {}))
    assert "Exchange" not in str(exc_info.value)
