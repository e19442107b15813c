"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Documents and items are normalised to templates, whose token windows are joined by hash. A bitmap
of bounded size filters out nearly all corpus windows before the join. Windows that align an item
to the same offset in a document form an *occurrence*, which counts only if it fills the item's
slots consistently: repeated values map to repeated values, and distinct names stay distinct.

A window that is at least two thirds placeholders matches many unrelated numeric tables. If its
values differ from the item's, it counts only when the occurrence contains an *anchor* window (the
``firm`` column: fewer placeholders, or an exact match), or spans the whole item and so all of its
literal tokens. An item with no literal tokens is only detected by an exact match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import iter_text_slices
from adtally.llm.corpus import row_key, join_annotations
from adtally.llm.templates import NAME, NUMBER, UNIT, Tokens
from adtally.operators.frames import spread
from adtally.storage.scratch import ScratchDir, materialize

_WINDOW_SCHEMA = """row struct<id long, hash long>, n_tokens long, position long, window long,
    n_slots int, words array<long>, kinds array<byte>"""
_MIN_ITEM_TOKENS = 4
_MAX_BITMAP_BITS = 28
_BATCH_BYTES = 1 << 20


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items``, and the ``item_id``, ``coverage`` and
    ``reparameterised`` of the item with the highest coverage (ties broken by smallest id).

    Clean documents, including null or empty texts, get a null ``item_id`` and a coverage of 0. See
    :func:`find_leaks` for ``options``.
    """
    leaks = _match_benchmark_items(docs, benchmark, **options)
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    )
    annotations = leaks.groupBy("row").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    annotations = annotations.select(
        "row", "n_items", "best.item_id", "best.coverage", "best.reparameterised"
    )
    flagged = join_annotations(docs, materialize(annotations))
    defaults = {"n_items": 0, "coverage": 0.0, "reparameterised": False}
    return flagged.fillna(defaults).withColumn("contaminated", F.col("n_items") > 0)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Return one row per distinct document and matching ``benchmark`` item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``n_matched`` (matched item tokens), ``coverage`` (their
    fraction of the item) and ``reparameterised`` (whether any slot value changed). The options are:

    - ``window`` (8): tokens per window. Shorter items must match in full; null items and those with
      fewer than four tokens are too short to match reliably and are skipped.
    - ``min_coverage`` (0.5) and ``min_tokens`` (13): an item is reported if either the fraction or
      the number of matched tokens reaches its threshold.
    - ``min_consistency`` (0.8): the minimum fraction of non-conflicting slot bindings per occurrence.
    """
    leaks = _match_benchmark_items(docs, benchmark, **options)
    return leaks.select(F.col("row.id").alias("doc_id"), *leaks.drop("row").columns)


def _match_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    with ScratchDir(docs.sparkSession) as scratch:
        all_windows = _extract_windows(
            items, range(min(_MIN_ITEM_TOKENS, window), window + 1)
        )
        width = F.size("words")
        item_windows = scratch.keep(
            all_windows.filter(width == F.least("n_tokens", F.lit(window)))
        )
        width_counts = dict(item_windows.groupBy(width).count().collect())
        may_match = _build_bitmap_filter(item_windows, sum(width_counts.values()))
        candidates = _extract_windows(
            spread(docs.select("doc_id", "text")), sorted(width_counts), may_match
        )

        occurrences = _align_matches(scratch.keep(candidates), item_windows)
        consistent = occurrences.filter(F.col("consistency") >= min_consistency)
        n_matched = F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast(
            "long"
        )
        leaks = consistent.groupBy("row", "item", "n_tokens").agg(
            n_matched.alias("n_matched"),
            (n_matched / F.col("n_tokens")).alias("coverage"),
            F.bool_or("changed").alias("reparameterised"),
        )
        meets_threshold = (F.col("coverage") >= min_coverage) | (
            F.col("n_matched") >= min_tokens
        )
        columns = [
            F.col("item.id").alias("item_id"),
            "n_matched",
            "coverage",
            "reparameterised",
        ]
        return materialize(leaks.filter(meets_threshold).select("row", *columns))


def _extract_windows(
    docs: DataFrame,
    widths: Sequence[int],
    may_match: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return the template windows of each text, with their tokens and token kinds."""

    def build_window_batch(
        row_keys: pa.Array, tokens: Tokens, width: int
    ) -> pa.RecordBatch:
        starts, hashes, n_slots = tokens.windows(width)
        if may_match:
            mask = may_match(hashes)
            starts = starts[mask]
            hashes = hashes[mask]
            n_slots = n_slots[mask]
        row_indices = tokens.words.row_of(starts)
        token_indices = (starts[:, None] + np.arange(width)).ravel()
        offsets = np.arange(0, len(token_indices) + 1, width)
        words = tokens.words.values.view(np.int64)
        return pa.record_batch(
            {
                "row": row_keys.take(row_indices),
                "n_tokens": tokens.words.lengths[row_indices],
                "position": starts - tokens.words.offsets[row_indices],
                "window": hashes.view(np.int64),
                "n_slots": n_slots,
                "words": pa.ListArray.from_arrays(offsets, words[token_indices]),
                "kinds": pa.ListArray.from_arrays(offsets, tokens.kinds[token_indices]),
            }
        )

    def iter_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _BATCH_BYTES):
                tokens = Tokens.of(batch["text"][row_slice])
                yield from (
                    build_window_batch(batch["row"][row_slice], tokens, width)
                    for width in widths
                )

    text = F.make_valid_utf8(F.col("text").cast("string"))
    return docs.select(row_key().alias("row"), text.alias("text")).mapInArrow(
        iter_window_batches, _WINDOW_SCHEMA
    )


def _build_bitmap_filter(
    item_windows: DataFrame, n_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a window hash filter with no false negatives and about 0.1% false positives.

    The bitmap is capped at 32 MB, so larger benchmarks let more false positives reach the join.
    """
    n_bits = min(n_windows.bit_length() + 10, _MAX_BITMAP_BITS)
    bit_index = F.shiftrightunsigned("window", 64 - n_bits)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    cells = (
        item_windows.groupBy(F.shiftright(bit_index, 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bitmap = np.zeros(1 << n_bits - 6, np.int64)
    bitmap[cells[0].to_numpy()] = cells[1].to_numpy()
    broadcast_bitmap = item_windows.sparkSession.sparkContext.broadcast(bitmap)

    def may_match(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> np.uint64(64 - n_bits)).view(np.int64)
        return (
            broadcast_bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
        ).astype(bool)

    return may_match


def _align_matches(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return matched positions (``places``) and slot consistency per document, item and alignment."""
    is_all_slots = F.col("n_slots") == F.size("words")
    doc_df = candidates.select(
        "row",
        "window",
        F.col("position").alias("spot"),
        F.col("words").alias("filling"),
    )
    item_df = item_windows.withColumn("bare", is_all_slots).withColumnsRenamed(
        {"row": "item", "kinds": "kind", "words": "value"}
    )
    shift = F.col("spot") - F.col("position")
    literal_matches = doc_df.join(item_df.filter("NOT bare"), "window").withColumn(
        "shift", shift
    )
    # Placeholder-only windows have few distinct hashes, so only join them at known alignments.
    expected = (
        literal_matches.select("row", "item", "shift")
        .distinct()
        .join(item_df.filter("bare"), "item")
    )
    expected = expected.withColumn("spot", F.col("position") + F.col("shift"))
    matches = literal_matches.unionByName(
        expected.join(doc_df, ["row", "spot", "window"])
    )

    is_anchor = (3 * F.col("n_slots") < 2 * F.size("value")) | (
        F.col("value") == F.col("filling")
    )
    # Also score anchor windows on their own, so unrelated numbers nearby cannot mask a leak.
    wide_flags = F.when(is_anchor, F.lit([False, True])).otherwise(F.lit([True]))
    matches = matches.repartition("row").select(
        "*", is_anchor.alias("firm"), F.explode(wide_flags).alias("wide")
    )
    aligned = matches.select(
        "*",
        F.posexplode(F.arrays_zip("kind", "value", "filling")).alias("step", "slot"),
    )
    slot = F.col("slot")
    is_slot = slot.kind.isin(NUMBER, UNIT, NAME)
    is_name = slot.kind == NAME

    def count_distinct_if(condition: Column, value: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, value)))

    n_bindings = count_distinct_if(is_slot, slot)
    n_value_conflicts = n_bindings - count_distinct_if(is_slot, slot.value)
    n_name_collisions = count_distinct_if(is_name, slot) - count_distinct_if(
        is_name, slot.filling
    )
    occurrences = aligned.groupBy("row", "item", "n_tokens", "shift", "wide").agg(
        F.collect_set(F.col("position") + F.col("step")).alias("places"),
        (
            1
            - (n_value_conflicts + n_name_collisions) / F.greatest(n_bindings, F.lit(1))
        ).alias("consistency"),
        F.bool_or(slot.value != slot.filling).alias("changed"),
        F.bool_or("firm").alias("anchored"),
    )
    return occurrences.filter(
        F.col("anchored") | (F.size("places") == F.col("n_tokens"))
    )
