from adtally.session import setting


def test_overlapping_config_overrides_persist_until_last_context_exits(spark):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    first = setting(spark, config_key, 7)
    second = setting(spark, config_key, 7)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None
