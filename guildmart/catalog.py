"""Every job that the command line offers, and the plain SQL that some of them are tested against."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from guildmart.mart.audit import verify_mart
from guildmart.mart.refresh import build_mart, refresh_mart, restore_mart
from guildmart.mart.repair import repair_mart
from guildmart.plans.integration import integrate
from guildmart.plans.sql_names import run_sql
from guildmart.sources.upkeep import compact_tables, stored_table, unused_folders
from guildmart.warehouse.load import load_source
from guildmart.warehouse.repair import repair_warehouse
from guildmart.warehouse.writer import create_warehouse

# These work on a warehouse or a mart in place.
OPERATIONS = (
    integrate,
    create_warehouse,
    load_source,
    repair_warehouse,
    build_mart,
    restore_mart,
    refresh_mart,
    verify_mart,
    repair_mart,
    run_sql,
    stored_table,
    compact_tables,
    unused_folders,
)

# The ``jobs`` module of each of these packages holds jobs that only read their input.
JOB_PACKAGES = (
    "quality",
    "warehouse",
    "mart",
    "plans",
    "analytics",
    "matching",
    "estimates",
    "models",
    "streaming",
)


def jobs() -> dict[str, Callable]:
    """The jobs that take a session and a ``data`` location and return a DataFrame, by name."""
    return discover_jobs(
        *(import_module(f"guildmart.{package}.jobs") for package in JOB_PACKAGES)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """The public functions that some modules define, by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def read_reference_sql(job: Callable) -> str | None:
    """DuckDB SQL that states a job's result, from ``sql/<job>.sql`` beside it; None if there is none."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            path := resources.files(package) / "sql" / f"{job.__name__}.sql"
        ).is_file()
    ):
        return None
    shared = resources.files("guildmart.warehouse") / "sql" / "shared_definitions.sql"
    return f"{shared.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
