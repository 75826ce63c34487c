"""Job registry. A job is a public function in one of ``MODULES`` with the signature ``(spark, data_dir, ...)``."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

MODULES = (
    "plans.sales.reports",
    "plans.sales.files",
    "plans.sales.models",
    "plans.inventory.reports",
    "plans.inventory.maintenance",
    "plans.shop.reports",
    "plans.shop.replays",
    "plans.shop.payments",
    "plans.shop.snapshots",
    "plans.blog.reports",
    "plans.blog.maintenance",
    "plans.blog.sites",
    "plans.accounts.registry",
    "plans.accounts.audits",
    "plans.office.expenses",
    "plans.office.lending",
    "plans.office.records",
    "streaming.totals",
    "streaming.stock",
    "streaming.payments",
    "streaming.lockout",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read a data directory, keyed by name and in ``MODULES`` order."""
    return discover_jobs(MODULES)


def source_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read a single ``source`` file or export instead of a data directory."""
    return discover_jobs(MODULES, "source")


def discover_jobs(
    module_names: Sequence[str], input_param: str = "data_dir"
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the given modules whose first two parameters are ``spark`` and ``input_param``."""
    modules = [importlib.import_module(f"tillhouse.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", input_param]
    }
