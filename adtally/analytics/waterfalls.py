"""Simulate waterfall revenue by replaying logged ad requests with all their bids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import null_to_zero, sum_columns
from adtally.operators.frames import join_null_safe, union_by_name

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, appKey string, ad_unit string, country string, "
    "offers array<struct<ad_network: string, instance_name: string, bid_micros: bigint>>"
)
WATERFALL_SCHEMA = (
    "appKey string, ad_unit string, country string, ad_network string, instance_name string, "
    "position int, floor_micros bigint"
)
MARKET_KEYS = ["appKey", "ad_unit", "country"]
LINE_ITEM_KEYS = ["ad_network", "instance_name"]


def extract_bids(requests: DataFrame) -> DataFrame:
    """Return one row per request and line item with its highest positive ``bid_micros``."""
    offers = F.array_distinct("offers")

    def is_highest_bid(offer: Column) -> Column:
        def outbids_offer(other: Column) -> Column:
            same_line_item = other.dropFields("bid_micros") == offer.dropFields(
                "bid_micros"
            )
            return same_line_item & (null_to_zero(other.bid_micros) > offer.bid_micros)

        return (offer.bid_micros > 0) & ~F.exists("offers", outbids_offer)

    return requests.select(
        "request_id", *MARKET_KEYS, F.inline(F.filter(offers, is_highest_bid))
    )


def replay_requests(requests: DataFrame, waterfalls: DataFrame) -> DataFrame:
    """Compute ``requests``, ``filled``, ``earned_micros`` and ``best_bid_micros`` per market.

    Each request is won by the first line item, ordered by position and then name, whose bid
    meets its floor price. ``best_bid_micros`` is the revenue if the highest bid always won.
    """
    matched_bids = join_null_safe(
        extract_bids(requests), waterfalls, [*MARKET_KEYS, *LINE_ITEM_KEYS]
    )
    winning_bid = F.min(F.struct("position", *LINE_ITEM_KEYS, "bid_micros"))[
        "bid_micros"
    ]
    filled_requests = (
        matched_bids.filter(F.col("bid_micros") >= null_to_zero("floor_micros"))
        .groupBy("request_id", *MARKET_KEYS)
        .agg(F.lit(1).alias("filled"), winning_bid.alias("earned_micros"))
    )
    max_bid = F.greatest(F.array_max("offers.bid_micros"), F.lit(0))
    all_requests = requests.select(
        *MARKET_KEYS, F.lit(1).alias("requests"), max_bid.alias("best_bid_micros")
    )
    aggregates = sum_columns("requests", "filled", "earned_micros", "best_bid_micros")
    return (
        union_by_name([all_requests, filled_requests])
        .groupBy(*MARKET_KEYS)
        .agg(*aggregates)
    )
