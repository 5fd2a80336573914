"""Check that partition sizes in foreign key validation stay bounded as the catalogue grows."""

from reelmart import session
from reelmart.quality import checks
from reelmart.sources.catalogue import Catalogue
from tests.support import get_partition_sizes, write_tables


def test_foreign_key_partition_sizes_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MOST_ROWS_PER_TASK", 1_000)
    data_dir = write_tables(
        tmp_path, {"genres_staging": [(f"m{film}", "Drama") for film in range(20_000)]}
    )
    sizes = get_partition_sizes(
        checks._count_foreign_key_references(
            Catalogue.read(spark, data_dir), "movie_id"
        )
    )
    assert sum(sizes) == 20_000 and max(sizes) < 1_300
