"""Check that partition sizes during ID assignment stay bounded as the number of fact runs grows."""

from reelmart import session
from reelmart.sources.catalogue import Catalogue
from reelmart.star.literal_fact import fact_runs
from tests.support import assert_rows_equal, get_partition_sizes, write_tables


def test_id_assignment_partition_sizes_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 250)
    films = [f"m{film:04}" for film in range(5_000)]
    data_dir = write_tables(
        tmp_path, {"ratings_staging": [(film, None, 1, 1) for film in films]}
    )
    runs_df = fact_runs(Catalogue.read(spark, data_dir))
    assert max(get_partition_sizes(runs_df)) < 400
    assert_rows_equal(
        runs_df.select("last_rating_id", "source_movie_id"), enumerate(films, 1)
    )
