"""Tests for parsing raw API responses. All bodies, including malformed ones, are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.audits.feed import find_malformed_lines, profile_json_fields
from adtally.functions.json_text import is_json
from adtally.functions.text import csv_fields
from adtally.session import create_local_dataframe
from adtally.sources.detail_files import validate_manifests, parse_lines
from adtally.sources.stats_answers import (
    RESPONSE_SCHEMA,
    validate_responses,
    read_stats,
)
from adtally.storage.scratch import ScratchDir
from tests.support import DAY, PULL_TIME, values

STATS_BODIES = {
    " [ ]\n": None,
    '[{"date": null, "data": [{}], "x": {"a": 1, "a": 2}}]': None,
    '[{"instanceId": 12345678901234567890123, "Date": 5}]': None,
    '[{"appKey": 1, "appKey": "last"}]': None,
    '[{"code": 5}]': None,
    None: "no_body",
    "": "no_body",
    " ": "not_json",
    "[] []": "not_json",
    "[],[]": "not_json",
    '[],"x":1': "not_json",
    "[]]": "not_json",
    "[]}": "not_json",
    "[{},]": "not_json",
    "[{'appKey': 'a'}]": "not_json",
    '[{"appKey": "raw\nbreak"}]': "not_json",
    '[{"unknown": "\\q"}]': "not_json",
    '[{"data": [{"revenue": NaN}]}]': "not_json",
    '[{"data": [{"revenue": 01}]}]': "not_json",
    '{"code": 1} x': "not_json",
    '{"code": null}': "error_code",
    '{"c\\u006fde": {"a": 1, "a": 2}, "x": 1, "x": 2}': "error_code",
    '{"Code": 1, "inner": {"code": 1}}': "bad_shape",
    "null": "bad_shape",
    "7": "bad_shape",
    '""': "bad_shape",
    '"[]"': "bad_shape",
    "{}": "bad_shape",
    "[null]": "bad_shape",
    "[[]]": "bad_shape",
    '[{}, ""]': "bad_shape",
    '[{"date": ""}]': "bad_shape",
    '[{"date": "2024-3-1"}]': "bad_shape",
    '[{"date": "2023-02-29"}]': "bad_shape",
    '[{"date": "2024-03-01\\n"}]': "bad_shape",
    '[{"date": 20240301}]': "bad_shape",
    '[{"att": true}]': "bad_shape",
    '[{"att": {"a": "b"}}]': "bad_shape",
    '[{"instanceId": 1.0}]': "bad_shape",
    '[{"instanceId": 1e3}]': "bad_shape",
    '[{"data": ""}]': "bad_shape",
    '[{"data": [null]}]': "bad_shape",
    '[{"data": [{"countryCode": 1}]}]': "bad_shape",
    '[{}, {"data": [{}, {"clicks": "NaN"}]}, {}]': "bad_shape",
    '[{"data": [{"clicks": ""}]}]': "bad_shape",
    '[{"data": [{"clicks": true}]}]': "bad_shape",
    '[{"data": [{"clicks": [1]}]}]': "bad_shape",
    '[{"data": [{"clicks": 1e999}]}]': "bad_shape",
}

MANIFEST_BODIES = {
    '{"urls": []}': None,
    '{"urls": ["a\\/b", ""], "more": {"code": 1}}': None,
    '{"urls": ["a"]} trailing': "not_json",
    '{"urls": ["a"], "code": null}': "error_code",
    '[{"urls": []}]': "bad_shape",
    '{"urls": null}': "bad_shape",
    '{"urls": "a"}': "bad_shape",
    '{"urls": [1]}': "bad_shape",
    '{"urls": ["a", null]}': "bad_shape",
    '{"URLS": []}': "bad_shape",
}


def responses(spark, *bodies):
    rows = [
        (response_id, DAY, DAY, PULL_TIME, 200, body)
        for response_id, body in enumerate(bodies)
    ]
    return create_local_dataframe(spark, rows, RESPONSE_SCHEMA)


def files(spark, *bodies):
    return create_local_dataframe(
        spark, [("url", body) for body in bodies], "url string, body string"
    )


def test_stats_validation_reports_first_matching_reason(spark):
    validated_df = validate_responses(responses(spark, *STATS_BODIES))
    assert dict(values(validated_df, "body", "reason")) == STATS_BODIES


def test_manifest_validation_reports_first_matching_reason(spark):
    validated_df = validate_manifests(responses(spark, *MANIFEST_BODIES))
    assert dict(values(validated_df, "body", "reason")) == MANIFEST_BODIES
    assert values(validated_df.dropna(subset="urls"), "urls") == [([],), (["a/b", ""],)]


def test_read_stats_flattens_records_and_adds_import_time(spark):
    records = [
        {
            "appKey": "007",
            "instanceId": 42,
            "data": [{"countryCode": "NA", "clicks": 2}, {}],
        },
        {"appKey": "é", "instanceId": "", "data": []},
    ]
    with ScratchDir(spark) as scratch:
        result = read_stats(responses(spark, json.dumps(records), "[]", "[1]"), scratch)
        columns = ["appKey", "instanceId", "countryCode", "clicks", "import_time"]
        assert values(result.rows, *columns) == [
            ("007", "42", None, None, PULL_TIME),
            ("007", "42", "NA", 2.0, PULL_TIME),
            ("é", None, None, None, PULL_TIME),
        ]
        assert values(result.problems, "answer_id", "appKey", "reason") == [
            (2, None, "bad_shape")
        ]


def test_field_profile_uses_last_duplicate_key_and_only_traverses_objects(spark):
    record = (
        r'{"a": 1, "a": "x", "data": [{"b": 1}], "data": [{"\u0063": {"d": 1}}, 5]}'
    )
    body = f"[{record}, {json.dumps(record)}]"
    profile_df = profile_json_fields(responses(spark, body, body + "]"))
    assert values(profile_df, "level", "field", "json_type", "occurrences") == [
        ("data", "c", "object", 1),
        ("record", "a", "string", 1),
        ("record", "data", "array", 1),
    ]


def is_parseable(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def text_lists_from(*tokens: str):
    text_strategy = st.lists(st.sampled_from(tokens), max_size=7).map("".join)
    return st.lists(text_strategy, min_size=150, max_size=300)


@settings(max_examples=15, deadline=None, database=None)
@given(
    text_lists_from(
        "[", "]", "{", "}", ",", '"k":', '"s"', "1", "null", " ", "[]", "{}", "'"
    )
)
def test_is_json_matches_standard_library(spark, texts):
    df = create_local_dataframe(spark, zip(texts), "text string")
    actual = dict(df.select("text", is_json(F.col("text"))).collect())
    assert actual == {text: is_parseable(text) for text in texts}


def reference_split_csv(line: str) -> list[str] | None:
    fields = [""]
    state = "start"
    for char in line:
        if state != "quoted" and char == ",":
            fields = [*fields, ""]
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = "bare" if state in ("start", "bare") else "quoted"
    return None if state == "quoted" else fields


@settings(max_examples=15, deadline=None, database=None)
@given(text_lists_from('"', '""', ",", '","', "a", " ", "\\", "\r", "$1", "\u2028"))
def test_csv_fields_matches_reference_parser(spark, lines):
    df = create_local_dataframe(spark, zip(lines), "line string")
    fields = dict(df.select("line", csv_fields(F.col("line"))).collect())
    assert fields == {line: reference_split_csv(line) for line in lines}


def test_long_quoted_field_is_not_truncated(spark):
    segment = 'ab",' * 50_000
    escaped = segment.replace('"', '""')
    assert values(parse_lines(files(spark, f'segment\n"{escaped}"')), "segment") == [
        (segment,)
    ]


def test_columns_map_to_first_exact_header_match(spark):
    body = 'revenue,Country,user_id,revenue,country\r\n+1e-2,x," 007 ",junk,""\r\n\r\n.5,,,,NA'
    lines_df = parse_lines(files(spark, body))
    assert values(
        lines_df, "line_no", "reason", "revenue", "user_id", "country", "segment"
    ) == [
        (2, None, 0.01, " 007 ", None, None),
        (4, None, 0.5, None, "NA", None),
    ]


def test_rejects_invalid_values_that_plain_cast_accepts(spark):
    invalid_values = {
        "revenue": ["NaN", "Infinity", "1e999", "1d", " 1", "0x1p3", "1_0", "٣"],
        "impressions": ["3.0", "1e2", " 1", "9223372036854775808", "+"],
        "event_timestamp": ["2024-03-01", "2024-03-01T00:00:00", "2024-02-30 00:00:00"]
        + ["2024-03-01 24:00:00", "2024-03-01 23:59:60", "2024-03-01 00:00:00.5"],
    }
    bodies = ["\n".join([column, *texts]) for column, texts in invalid_values.items()]
    expected = sorted(
        (text, "bad_value") for texts in invalid_values.values() for text in texts
    )
    assert (
        values(find_malformed_lines(files(spark, *bodies)), "line", "reason")
        == expected
    )


@pytest.mark.parametrize(
    ("any_level", "expected"),
    [
        (False, [(None, None, 3.0), (None, None, 5.0)]),
        (True, [("DE", "7", 3.0), ("US", None, 5.0)]),
    ],
)
def test_misplaced_field_warns_and_is_read_only_with_any_level(
    spark, caplog, any_level, expected
):
    body = (
        '[{"countryCode": "US", "data": [{"revenue": 5}]},'
        ' {"countryCode": "DE", "revenue": 9, "data": [{"revenue": 3, "instanceId": 7}]}]'
    )
    with ScratchDir(spark) as scratch:
        df = read_stats(responses(spark, body), scratch, any_level=any_level).rows
        assert values(df, "countryCode", "instanceId", "revenue") == expected
    warning_args = [record.args[:2] for record in caplog.records]
    assert warning_args == [("countryCode", 2), ("instanceId", 1), ("revenue", 1)]


def test_stats_bodies_are_scanned_in_small_batches(spark, tmp_path):
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    original_batch_size = spark.conf.get(batch_size_key, None)
    batch_counts = []

    class ScratchDirSpy(ScratchDir):
        def keep(self, df):
            df.collect()
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            batch_counts.append(scan.executeColumnar().count())
            return super().keep(df)

    rows = [(n, DAY, DAY, PULL_TIME, 200, '[{"appKey": "app"}]') for n in range(640)]
    path = str(tmp_path / "answers")
    create_local_dataframe(spark, rows, RESPONSE_SCHEMA).coalesce(1).write.parquet(path)
    with ScratchDirSpy(spark) as scratch:
        assert read_stats(spark.read.parquet(path), scratch).rows.count() == 640
    assert batch_counts == [10]
    assert spark.conf.get(batch_size_key, None) == original_batch_size
