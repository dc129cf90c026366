"""Tests for the command-line interface."""

from datetime import date

import pytest

from shelfpulse.cli import build_parser, main
from shelfpulse.jobs import JOBS
from tests.building import make_post, make_sale, write_tables
from tests.comparison import column


@pytest.fixture
def data_dir(tmp_path):
    sales = [make_sale("2018-03-01", line="Velas"), make_sale()]
    posts = [make_post(id_, short_text="VelasLoja") for id_ in (1, 2)]
    return write_tables(tmp_path / "data", sale_records=sales, posts=posts)


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
        assert name in parser.format_help()


@pytest.mark.parametrize(
    "line", ["top_line", "top_line --data-dir d --period 2019-13", "unknown"]
)
def test_invalid_arguments_exit_with_usage_error(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_prints_result_to_stdout(spark, data_dir, capsys):
    main(["top_line", "--data-dir", data_dir, "--period", "2018-03"])
    assert "|Velas|2018|" in capsys.readouterr().out


def test_saves_result_and_fails_if_output_exists(spark, data_dir, output):
    options = "--period 2018-03 --retailer loja --cap 1".split()
    arguments = ["line_posts", "--data-dir", data_dir, "--save", output, *options]
    main(arguments)
    with pytest.raises(Exception, match="already exists"):
        main(arguments)
    assert column(spark.read.parquet(output), "post_id") == [1]
