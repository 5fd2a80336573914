from reelmart.cli import main
from tests.support import get_sample_dir


def test_load_then_build_then_dashboard(spark, small_uploads, tmp_path, capsys):
    database_args = ["--database", "from_the_command_line", "--location", str(tmp_path)]
    assert main(["load", "--csv", small_uploads, *database_args]) == 0
    assert main(["build", *database_args]) == 0
    assert "from_the_command_line.fact_ratings: 13 rows" in capsys.readouterr().out
    assert main(["build", "--csv", small_uploads, *database_args]) == 1
    assert "overwrite" in capsys.readouterr().err
    assert main(["dashboard", *database_args]) == 0
    assert "Ada Novak" in capsys.readouterr().out


def test_arrivals_default_format_retry_and_expired_folders(spark, tmp_path, capsys):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "ratings.csv").write_text("m1,7,1,1\nm2,NULL,1,1\n")
    source_args = ["--csv", str(tmp_path / "uploads")]
    database_args = [
        "--database",
        "partly_uploaded",
        "--location",
        str(tmp_path / "database"),
    ]
    assert main(["arrivals", *source_args]) == 0
    assert "|missing|    5|" in capsys.readouterr().out
    assert main(["load", *source_args, *database_args]) == 1
    assert "movie.csv" in capsys.readouterr().err
    assert (
        main(
            [
                "load",
                *source_args,
                "--allow-missing",
                "--default-format",
                *database_args,
            ]
        )
        == 0
    )
    assert "ratings_staging: 2 rows" in capsys.readouterr().out
    assert main(["load", *source_args, "--allow-missing", *database_args]) == 0
    assert main(["retry", *database_args]) == 0
    assert "ratings.csv: 1 lines recovered" in capsys.readouterr().out
    assert main(["expired", *database_args]) == 0
    assert not capsys.readouterr().out
    assert main(["expired", "--retention-hours", "0", *database_args]) == 0
    assert "/ratings_staging_" in capsys.readouterr().out


def test_list_and_run_named_query(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert (
        "top_countries: Report the countries with the most films."
        in capsys.readouterr().out
    )
    assert (
        main(
            [
                "query",
                "top_countries",
                "--data",
                get_sample_dir("sf0.001"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
