"""Check that the genre classifier's partition sizes stay bounded as the film count grows. Titles are synthetic."""

from reelmart import session
from reelmart.models import queries as models
from tests.support import assert_rows_equal, get_partition_sizes, write_tables


def test_scoring_partition_sizes_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 400)
    title_genre_pairs = [("ghost", "Horror"), ("laugh", "Comedy")]
    films = [
        (f"m{film}", *title_genre_pairs[film % 2], 1990 if film < 200 else 2022)
        for film in range(4_200)
    ]
    tables = {
        "movies_staging": [
            (film, title, year, *[None] * 6) for film, title, _, year in films
        ],
        "genres_staging": [(film, genre) for film, _, genre, _ in films[:200]],
    }
    suggestions_df = models.suggest_film_genres(spark, write_tables(tmp_path, tables))
    assert max(get_partition_sizes(suggestions_df)) < 300
    assert_rows_equal(
        suggestions_df, [(film, False, genre) for film, _, genre, _ in films[200:]]
    )
