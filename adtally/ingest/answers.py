"""Load raw stats responses into one table, bypassing load windows, the registry and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtally.sources.stats_answers import read_stats
from adtally.storage.report_table import ReportTable
from adtally.storage.scratch import ScratchDir


def load_stats_any_nesting(responses: DataFrame, table: ReportTable) -> None:
    """Upsert the rows of all valid responses, accepting fields at any nesting level.

    Fields found at an unexpected level are logged. Rows without a date or an app key are dropped.
    """
    with ScratchDir(table.spark) as scratch:
        stats_df = read_stats(responses, scratch, any_level=True).rows
        table.upsert(stats_df.dropna(subset=["date", "appKey"]))
