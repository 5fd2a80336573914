"""Check that the recommender's partition sizes stay bounded as the number of historical pairs grows."""

from reelmart import session
from reelmart.models import casting
from tests.support import get_partition_sizes_before_ranking


def test_candidate_partition_sizes_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 1_000)
    pairs_df = spark.range(2_000).selectExpr(
        "concat('d', id % 500)", "concat('p', id % 701)", "1L"
    )
    pairs_df = pairs_df.toDF("director_id", "performer_id", "films")
    sizes = get_partition_sizes_before_ranking(
        monkeypatch,
        casting,
        lambda: casting._recommend(pairs_df, 10, casting.POPULARITY_WEIGHT),
    )
    assert sum(sizes) >= 5_000 and max(sizes) < 1_000
