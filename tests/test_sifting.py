"""Tests that downloads not listed in a manifest are not shuffled. URLs and bodies are synthetic."""

from pyspark.sql import functions as F

from adtally.operators import frames
from adtally.reports import USERS
from adtally.session import create_local_dataframe
from adtally.sources.detail_files import MANIFEST_SCHEMA, read_details
from adtally.storage.scratch import ScratchDir
from tests.support import DAY, PULL_TIME, values


def test_unlisted_file_bodies_are_not_shuffled(spark):
    manifest = (1, USERS.name, "app", DAY, PULL_TIME, 200, '{"urls": ["7", "7"]}')
    body = F.when(F.col("id") == 7, "revenue\n5").otherwise(
        F.raise_error(F.lit("shuffled"))
    )
    files_df = spark.range(50).select(
        F.col("id").cast("string").alias("url"), body.alias("body")
    )
    with ScratchDir(spark) as scratch:
        manifests_df = create_local_dataframe(spark, [manifest], MANIFEST_SCHEMA)
        result = read_details(USERS, manifests_df, files_df.repartition(3), scratch)
        assert values(result.rows, "revenue") == [(5.0,), (5.0,)]


def test_prefilter_collisions_do_not_drop_or_duplicate_matching_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", 8)
    keys_df = spark.range(300).union(spark.range(300))
    retained_keys = [
        key
        for (key,) in values(frames.prefilter_by_keys(spark.range(3000), keys_df, "id"))
    ]
    assert retained_keys[:300] == list(range(300))
    assert 300 < len(retained_keys) == len(set(retained_keys)) < 2000
