"""Temporary views over stored tables. A view is refreshed whenever its own session commits a version."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from guildmart.sources.folders import TableFolders
from guildmart.tables import Table

if TYPE_CHECKING:
    from guildmart.sources.store import Snapshot

# Session config key that maps each view to its source location and table.
_VIEWS_CONF_KEY = "guildmart.views"


def create_views(snapshot: Snapshot, views: Mapping[str, Table]) -> None:
    """Register tables as temporary views. A missing table's view is empty until the table is committed."""
    spark = snapshot.store.spark
    for view_name, table in views.items():
        folders = (
            snapshot.locate(table)
            if snapshot.holds(table)
            else TableFolders.declared(table)
        )
        folders.read(spark).createOrReplaceTempView(view_name)
    view_sources = {
        view_name: [snapshot.store.location, table.name]
        for view_name, table in views.items()
    }
    spark.conf.set(_VIEWS_CONF_KEY, json.dumps(_get_view_sources(spark) | view_sources))


def update_views(snapshot: Snapshot) -> None:
    """Refresh the views over a store's tables to read from ``snapshot``."""
    for view_name, (location, table_name) in _get_view_sources(
        snapshot.store.spark
    ).items():
        if location == snapshot.store.location and table_name in snapshot:
            snapshot.read(table_name).createOrReplaceTempView(view_name)


def _get_view_sources(spark: SparkSession) -> dict[str, list[str]]:
    return json.loads(spark.conf.get(_VIEWS_CONF_KEY, "{}"))
