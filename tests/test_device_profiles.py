from adtally.analytics.devices import build_lifetime_profiles
from adtally.operators import sharing
from adtally.reports import IMPRESSIONS
from tests.support import make_report_df, values

BUSY_DEVICE_ROWS = [
    {
        "advertising_id": "busy",
        "user_id": str(n),
        "ad_network": "steady",
        "revenue": 1.0,
    }
    for n in range(999)
]
REVENUE_OUTLIER_ROW = {
    "advertising_id": "busy",
    "ad_network": "lucky",
    "revenue": 900.0,
}


def test_aggregates_skewed_device_across_partitions_without_extra_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sharing, "ROWS_PER_TASK", 100)
    profiles_df = build_lifetime_profiles(
        make_report_df(spark, IMPRESSIONS, *BUSY_DEVICE_ROWS, REVENUE_OUTLIER_ROW)
    )
    profiles_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    metrics = values(profiles_df, "apps", "active_days", "impressions", "top_network")
    assert metrics == [(1, 1, 1000, "steady")]


def test_skewed_device_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sharing, "ROWS_PER_TASK", 100)
    df = make_report_df(spark, IMPRESSIONS, *BUSY_DEVICE_ROWS)

    def count_rows_per_part(partitioned_df):
        return partitioned_df.groupBy("advertising_id", "part").count()

    counts_df = sharing.reduce_in_parts(
        df, "advertising_id", IMPRESSIONS, count_rows_per_part, df
    )
    sizes = [size for (size,) in values(counts_df, "count")]
    assert sum(sizes) == 999 and max(sizes) < 200
