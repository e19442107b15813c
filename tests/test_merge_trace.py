from pyspark.sql import functions as F

from adtally.operators import sharing
from adtally.operators.versions import merge_with_audit
from adtally.reports import IMPRESSIONS
from tests.support import make_report_df, values


def test_merge_with_audit_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sharing, "ROWS_PER_TASK", 100)
    existing_df, batch_df = (
        make_report_df(
            spark,
            IMPRESSIONS,
            *({"user_id": str(n)} for n in range(start, start + 1000))
        )
        for start in (0, 500)
    )
    audit_df = merge_with_audit(existing_df, batch_df, IMPRESSIONS)
    partition_sizes = [
        size for _, size in audit_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 20 and max(partition_sizes) < 200
    outcome_counts = values(audit_df.groupBy("was_stored", "batch_rows").count())
    assert outcome_counts == [(False, 1, 500), (True, 0, 500), (True, 1, 500)]
