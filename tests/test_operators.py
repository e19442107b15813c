import math
from collections import Counter
from datetime import date, datetime
from fractions import Fraction
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.measures import micros, rounded_rate
from adtally.operators.conform import conform_to_schema
from adtally.operators.graph import connected_components, find_nearest_sources
from adtally.operators.running import add_running_total
from adtally.operators.salting import join_salted
from adtally.operators.versions import keep_latest
from adtally.reports import REPORTS, USERS, report_named
from adtally.session import create_local_dataframe
from adtally.snapshot import Snapshot
from adtally.storage.scratch import ScratchDir
from tests.support import assert_same_rows, make_report_df, values


def round_half_away_from_zero(number: Fraction) -> int:
    return int(math.copysign(math.floor(abs(number) + Fraction(1, 2)), number))


def test_micros_rounds_half_away_from_zero(spark):
    dollars = [
        0.0,
        5e-7,
        -5e-7,
        1.5e-6,
        2.5e-6,
        4.9999999999999994e-7,
        0.1 + 0.2,
        1234567.8901235,
    ]
    df = create_local_dataframe(
        spark, [(value,) for value in [*dollars, None]], "revenue double"
    )
    expected = [
        (value, round_half_away_from_zero(Fraction(value * 1e6))) for value in dollars
    ]
    assert_same_rows(values(df.select("revenue", micros())), [*expected, (None, 0)])


def test_rates_are_rounded_from_exact_quotient(spark):
    cases = list(product((1.005, -1.005, 0.04, 2.01, 0.0), (1e3, -8.0, 9.0)))
    df = create_local_dataframe(
        spark, [*cases, (1.0, 0.0)], "above double, below double"
    )
    expected = [
        (
            a,
            b,
            round_half_away_from_zero(100_000 * Fraction(str(a)) / Fraction(b)) / 100,
        )
        for a, b in cases
    ]
    result = df.select("*", rounded_rate(1000, "above", "below"))
    assert_same_rows(values(result), [*expected, (1.0, 0.0, 0.0)])


def test_rejects_unknown_report():
    with pytest.raises(ValueError, match="unknown report"):
        report_named("trial")


def test_keep_latest_returns_entire_latest_row_even_with_lower_revenue(spark):
    old_row = {"import_time": datetime(2024, 3, 4), "revenue": 9.0, "impressions": 9}
    df = make_report_df(spark, USERS, old_row, {"revenue": 1.0})
    assert values(keep_latest(df, USERS), "impressions", "revenue") == [(None, 1.0)]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_keep_latest_is_order_independent_and_idempotent(spark, awkward, report):
    df = Snapshot(spark, awkward).stored(report)
    shuffled_df = df.orderBy(F.rand(3)).repartition(5)
    deduped_twice_df = keep_latest(keep_latest(shuffled_df, report), report)
    assert values(deduped_twice_df) == values(keep_latest(df, report))


def test_conform_reorders_casts_and_drops_columns(spark):
    df = create_local_dataframe(
        spark, [("7", "extra", "2024-03-01")], "n string, more string, day string"
    )
    result = conform_to_schema(df, StructType.fromDDL("day date, n bigint"))
    assert values(result) == [(date(2024, 3, 1), 7)]


def test_conform_rejects_missing_columns_and_invalid_values(spark):
    df = create_local_dataframe(spark, [("abc",), (None,)], "n string")
    with pytest.raises(ValueError, match="missing columns: day"):
        conform_to_schema(df, StructType.fromDDL("day date, n bigint"))
    with pytest.raises(PySparkException, match="a value of n is no bigint"):
        conform_to_schema(df, StructType.fromDDL("n bigint")).collect()


def test_running_total_accumulates_across_partitions(spark, many_small_tasks):
    rng = Random(0)
    groups = ["hot", "hot", None, "x"]
    rows = [(rng.choice(groups), n, rng.randint(-5, 9)) for n in range(900)]
    totals = Counter()
    expected = []
    for group, position, amount in reversed(rows):
        expected.append((group, position, amount, totals[group]))
        totals[group] += amount
    df = create_local_dataframe(spark, rows, "name string, position int, amount int")
    result = add_running_total(df, ["name"], [F.desc("position")], F.col("amount"))
    assert_same_rows(values(result), [(*row, totals[row[0]]) for row in expected])


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark):
    lookup_df = create_local_dataframe(
        spark, [("hot", "h"), ("cold", "c"), ("idle", "i")], "k string, v string"
    )
    keys = ["hot"] * 900 + ["cold"] * 2 + ["unmatched", None] * 50
    skewed_df = create_local_dataframe(spark, enumerate(keys), "n int, k string")
    with ScratchDir(spark) as scratch:
        joined_df = join_salted(lookup_df, skewed_df, "k", scratch)
        assert values(joined_df) == values(lookup_df.join(skewed_df, "k"))
        assert max(
            values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
        ) < (400,)


def test_connected_components_handles_long_chain_star_and_isolated_nodes(
    spark, many_small_tasks
):
    chain_nodes = [f"c{n}" for n in range(1500)]
    Random(0).shuffle(chain_nodes)
    star_edges = [("hub", f"s{n}") for n in range(800)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        ("alone", "alone"),
        ("p", "q"),
        ("q", "p"),
    ]
    with ScratchDir(spark) as scratch:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "a string, b string"), scratch
        )
        groups = (
            components_df.groupBy("component").agg(F.collect_list("node")).collect()
        )
    expected = [
        chain_nodes,
        ["hub", *(leaf for _, leaf in star_edges)],
        ["alone"],
        ["p", "q"],
    ]
    assert sorted(sorted(nodes) for _, nodes in groups) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in groups)


def test_find_nearest_sources_traverses_entire_chain(spark):
    memberships = [
        (f"n{node}", f"t{link}") for link in range(40) for node in (link, link + 1)
    ]
    with ScratchDir(spark) as scratch:
        nearest_df = find_nearest_sources(
            create_local_dataframe(spark, memberships, "node string, tie string"),
            create_local_dataframe(spark, [("n0",)], "node string"),
            scratch,
        )
        assert values(nearest_df, "hops", "node") == [
            (hops, f"n{hops}") for hops in range(41)
        ]


def test_find_nearest_sources_breaks_distance_ties_by_smallest_id(spark):
    nodes_by_link = {"t1": "zm", "t2": "ym", "t3": "mno", "t4": "oa", "t5": "uv"}
    memberships = [
        (node, link) for link, nodes in nodes_by_link.items() for node in nodes
    ]
    with ScratchDir(spark) as scratch:
        nearest_df = find_nearest_sources(
            create_local_dataframe(spark, memberships, "node string, tie string"),
            create_local_dataframe(spark, zip("zyaq"), "node string"),
            scratch,
        )
        non_source_rows = values(
            nearest_df.filter("hops > 0"), "node", "hops", "source"
        )
        assert non_source_rows == [("m", 1, "y"), ("n", 2, "a"), ("o", 1, "a")]
        assert values(nearest_df.filter("hops = 0"), "node", "source") == [
            (n, n) for n in "aqyz"
        ]
