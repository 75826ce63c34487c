"""Expected results for each job, computed by its DuckDB query or serial reference implementation."""

from __future__ import annotations

import re
from importlib import import_module
from pathlib import Path

from tests.serial import accounts, blog, files, inventory, lending, shop
from tests.support.datasets import Dataset
from tillhouse.jobs import all_jobs

JOBS = all_jobs()

# These jobs have no exact expected result, so they are tested against error bounds instead.
APPROXIMATE_JOBS = (
    "approx_distinct_customers",
    "approx_transaction_quantiles",
    "approx_most_viewed_posts",
    "category_revenue_forecast",
    "customer_segments",
    "cross_sell_recommendations",
    "sales_generate",
)
EXACT_JOBS = [name for name in JOBS if name not in APPROXIMATE_JOBS]


def documented_columns(job_name: str) -> list[tuple[str, ...]]:
    """Return a job's output column names and types as documented in docs/jobs.md."""
    docs_text = (Path(__file__).parents[2] / "docs" / "jobs.md").read_text()
    schema_text = re.search(
        rf"^### {job_name}$.*?^- Returns: (.*?)$", docs_text, re.MULTILINE | re.DOTALL
    )[1]
    return [tuple(column.strip("`").split("` ")) for column in schema_text.split(", ")]


def expected_rows(job_name: str, data: Dataset) -> list[dict]:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    if query := getattr(import_module(f"{package}.sql"), job_name.upper(), None):
        return data.sql(query)
    reference_impl = next(
        vars(module)[job_name]
        for module in (accounts, blog, files, inventory, lending, shop)
        if job_name in vars(module)
    )
    return list(reference_impl(data))
