"""The reporting snapshot: a copy of the warehouse with its four fact tables unioned into one."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from blotter.frames import stack
from blotter.storage.tables import TableFolder
from blotter.warehouse.facts import union_facts
from blotter.warehouse.schema import DIMENSIONS, TABLES
from blotter.warehouse.store import Warehouse

FACT_UNION = "fact_union"
REFRESH_LOG_SCHEMA = """
    source_table string, snapshot_table string, rows_inserted bigint, filled_cells bigint,
    total_rows_inserted bigint
"""


def refresh_snapshot(warehouse: Warehouse, snapshot_dir: str) -> list[dict[str, Any]]:
    """Overwrite the four snapshot tables and return a refresh log with counts per source table.

    The counts are computed from the written snapshot and saved in its journal.
    """
    source_tables = warehouse.tables()
    snapshot_tables = {
        FACT_UNION: union_facts(source_tables),
        **{name: source_tables[name] for name in DIMENSIONS},
    }
    snapshot = TableFolder(warehouse.spark, snapshot_dir)
    snapshot.journal.record(finished=False)
    published_tables = snapshot.publish(snapshot_tables)
    warehouse.require_unchanged()

    counts_by_table = dict.fromkeys(TABLES, (0, 0)) | _count_rows_and_cells(
        published_tables
    )
    total_rows = sum(row_count for row_count, _ in counts_by_table.values())
    refresh_log = [
        {
            "source_table": name,
            "snapshot_table": name if name in DIMENSIONS else FACT_UNION,
            "rows_inserted": row_count,
            "filled_cells": cell_count,
            "total_rows_inserted": total_rows,
        }
        for name, (row_count, cell_count) in counts_by_table.items()
    ]
    snapshot.journal.record(finished=True, warehouse=warehouse.root, tables=refresh_log)
    return refresh_log


def _count_rows_and_cells(
    snapshot: Mapping[str, DataFrame],
) -> dict[str, tuple[int, int]]:
    """Count the snapshot's rows and non-null cells per source warehouse table."""

    def count_cells_per_row(name: str) -> DataFrame:
        source_expr = "table_name" if name == FACT_UNION else f"'{name}'"
        cell_count_expr = " + ".join(
            f"int({column} IS NOT NULL)" for column in snapshot[name].columns
        )
        return snapshot[name].selectExpr(
            f"{source_expr} AS source", f"{cell_count_expr} AS cells"
        )

    totals_df = (
        stack(map(count_cells_per_row, snapshot))
        .groupBy("source")
        .agg(count("*"), F.sum("cells"))
    )
    return {
        source: (row_count, cell_count)
        for source, row_count, cell_count in totals_df.collect()
    }
