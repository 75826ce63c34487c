from __future__ import annotations

from datetime import datetime
from pathlib import Path

from tests.support.expected import JOBS
from tillhouse import __main__ as command_line


def test_runs_job_with_options_and_saves_result(
    spark, sample, out, capsys, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    command_line.main(
        ["top_products_by_revenue", sample.path, "--count", "3", "--save", out]
    )

    assert "revenue" in capsys.readouterr().out
    assert sorted(row.rank for row in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_option_types_match_job_parameters():
    parse_args = command_line.build_parser().parse_args
    assert parse_args(
        ["blog_home_feed", "data", "--as-of", "2025-02-01T10:00"]
    ).as_of == datetime(2025, 2, 1, 10)
    assert parse_args(
        ["shop_state_export", "data", "--sections", "users", "orders"]
    ).sections == ["users", "orders"]
    assert parse_args(["low_stock_report", "data"]).threshold == 5


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    usage = command_line.build_parser().format_help()
    assert [job for job in JOBS if job not in usage or f"`{job}`" not in readme] == []
