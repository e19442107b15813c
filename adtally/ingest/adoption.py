"""Bootstrap a warehouse from the data and import log of an existing installation."""

from __future__ import annotations

from collections.abc import Sequence

from adtally.plans.apps import AppConfig
from adtally.reports import REPORTS, Report
from adtally.session import map_concurrently, run_concurrently
from adtally.snapshot import Snapshot
from adtally.storage.warehouse import Warehouse

# Load id assigned to migrated log entries.
ADOPTED = "adopted"


def adopt(
    snapshot: Snapshot, warehouse: Warehouse, reports: Sequence[Report] = REPORTS
) -> dict[Report, dict[str, int]]:
    """Migrate the stored rows and then the import log.

    Returns the skipped row counts from :func:`bootstrap_from_snapshot`.
    """
    skipped_counts = bootstrap_from_snapshot(snapshot, warehouse, reports)
    warehouse.log.record(ADOPTED, snapshot.import_log)
    return skipped_counts


def bootstrap_from_snapshot(
    snapshot: Snapshot, warehouse: Warehouse, reports: Sequence[Report] = REPORTS
) -> dict[Report, dict[str, int]]:
    """Populate the destination tables with the snapshot's deduplicated rows.

    Apps that are registered but not listed are included, so that their history is available if
    they are listed again. Rows of apps without a destination are counted, logged and skipped.
    """
    if warehouse.exists():
        raise FileExistsError(f"{warehouse.root} already has an import log")
    tables = snapshot.apps.tables
    registered_apps = AppConfig(frozenset(app for app, _ in tables), tables)

    def bootstrap_report(report: Report) -> dict[str, int]:
        stored_df = snapshot.stored(report)
        _, skipped_counts = run_concurrently(
            snapshot.spark,
            lambda: warehouse.upsert(
                ADOPTED, report, registered_apps.route(stored_df, report)
            ),
            lambda: registered_apps.report_left_out(stored_df, report),
        )
        return skipped_counts

    return dict(
        zip(
            reports,
            map_concurrently(snapshot.spark, bootstrap_report, reports),
            strict=True,
        )
    )
