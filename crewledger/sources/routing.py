"""Route rows in a single pass to a main table and a side table, such as a quarantine."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from crewledger.sources import files
from crewledger.sources.versioned import Batch, VersionedTable


class Route(NamedTuple):
    """A target table and the columns to write to it."""

    table: VersionedTable
    columns: Sequence[str]


def get_quarantine_name(table_name: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return f"{table_name}_quarantine"


def write_split(
    df: DataFrame,
    side_condition: Column,
    main_route: Route,
    side_route: Route,
    *,
    overwrite: bool = False,
    batch: Batch | None = None,
) -> None:
    """Write rows matching ``side_condition`` to ``side_route`` and the rest to ``main_route``.

    The side table is published first, so a reader that sees a load in the main table also sees
    that load's rows in the side table.
    """
    if main_route.table.has_applied(batch):
        return
    side_condition = side_condition.eqNullSafe(True)
    side_only_columns = [
        name for name in side_route.columns if name not in main_route.columns
    ]
    masked_df = df.withColumns(
        {name: when(side_condition, col(name)) for name in side_only_columns}
    )
    partition_folders = main_route.table.stage_parts(masked_df, side_condition)

    def publish(route: Route, folder: str | None) -> None:
        schema = df.select(*route.columns).schema
        route.table.publish(
            schema, [folder] if folder else [], overwrite=overwrite, batch=batch
        )

    if not side_route.table.has_applied(batch):
        if folder := partition_folders.get("true"):
            files.move(
                main_route.table.spark,
                main_route.table.location(folder),
                side_route.table.location(folder),
            )
        publish(side_route, folder)
    publish(main_route, partition_folders.get("false"))
