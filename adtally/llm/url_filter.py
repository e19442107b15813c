"""Rule-based URL filtering, falling back to the likelihood ratio of character language models.

One variable-order Markov model is trained on the URLs that rules allow, and another on those they
block. A URL's score is its per-character log-likelihood ratio, blocked over allowed. Platt scaling,
fitted on held-out URLs labelled by the rules, converts the score to a probability.

The set of n-grams is unbounded, so their counts are kept in a DataFrame. The most frequent ones
would skew a join, so they are broadcast; all others are resolved with a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import RaggedArray, shift_values, iter_text_slices
from adtally.llm.corpus import WorkTables
from adtally.llm.unigram import get_count_histogram, get_min_frequent_count
from adtally.storage.scratch import materialize

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Special symbols outside the byte range: end of URL, start padding and wildcard.
_END, _BEFORE, _ANY = 256, 257, 258
_SMOOTHING = 4.0
_CALIBRATION_FOLDS = 5
_SLICE_BYTES = 1 << 17


class UrlRule(NamedTuple):
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_order: int = 5,
    frequent_grams: int = 500_000,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add each ``url``'s host, path, ``rule``, ``log_ratio``, ``p_block`` and ``verdict``.

    The longest matching rule applies, with ties broken by rule order. If none matches, a URL is
    blocked when ``p_block`` exceeds ``block_threshold``. Null URLs are treated as empty strings,
    and any URL without ``://`` has an empty host and path. All rows that match a rule are used for
    training, including duplicates; unless both verdicts occur, ``p_block`` is 0.5 for every row.
    Other columns are passed through.

    Contexts have up to ``max_order`` bytes. At most ``frequent_grams`` context and n-gram counts
    are broadcast; this limit does not affect the results.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _URL_PARTS, 1), _CAPITALS, _CAPITALS.lower()
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _URL_PARTS, 2)}
    )
    rule = _match_longest_rule(rules)

    url_bytes = url.cast("binary")
    is_blocked = rule.verdict == "block"
    examples = parsed.select(
        url_bytes.alias("data"), is_blocked.alias("blocked")
    ).dropna()
    is_held_out = F.pmod(F.xxhash64("data"), F.lit(_CALIBRATION_FOLDS)) == 0
    with WorkTables(pages.sparkSession) as work:
        examples = examples.withColumn("unseen", is_held_out)
        grams = work.keep(_count_ngrams(examples, max_order))
        score_urls = partial(
            _with_log_ratios, max_order=max_order, room=frequent_grams, work=work
        )
        slope, intercept = 0.0, 0.0
        if grams.select("blocked").distinct().count() == 2:
            held_out = score_urls(examples.filter("unseen"), grams.filter("NOT unseen"))
            slope, intercept = _calibrate(held_out)
        packed = parsed.withColumn("rule", rule.rule).select(
            F.struct("*").alias("page"), url_bytes
        )
        scored = score_urls(packed.toDF("page", "data"), grams)

    model_verdict = F.when(F.col("p_block") > block_threshold, "block").otherwise(
        "allow"
    )
    return (
        scored.select(
            F.col("page").withField("log_ratio", F.col("log_ratio")).alias("page")
        )
        .select("page.*")
        .withColumn(
            "p_block", 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
        )
        .withColumn("verdict", F.coalesce(rule.verdict, model_verdict))
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, matches = F.col("host"), []
    for verdict, domain, prefix in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & F.col(
            "path"
        ).startswith(prefix)
        rule_struct = F.struct(
            F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict")
        )
        matches.append(F.when(is_match, rule_struct))
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def _encode_urls(urls: pa.Array) -> RaggedArray:
    url_bytes = RaggedArray.of_bytes(urls)
    symbols = np.insert(url_bytes.values.astype(np.uint16), url_bytes.offsets[1:], _END)
    return RaggedArray(symbols, url_bytes.offsets + np.arange(len(url_bytes.offsets)))


def _grams(symbols: RaggedArray, max_order: int) -> pa.DictionaryArray:
    """For each order from 0 up, return every symbol's context, then every context plus symbol."""
    positions = np.arange(len(symbols.values)) - symbols.row_starts()
    context, grams = [], []
    for order in range(1, max_order + 2):
        for last_symbols in (np.full_like(symbols.values, _ANY), symbols.values):
            flat_grams = np.stack([*context, last_symbols], axis=1).ravel()
            grams.append(
                RaggedArray(
                    flat_grams, order * np.arange(len(last_symbols) + 1)
                ).to_binary()
            )
        context.append(
            np.where(positions >= order, shift_values(symbols.values, order), _BEFORE)
        )
    return pa.concat_arrays(grams).dictionary_encode()


def _count_ngrams(examples: DataFrame, max_order: int) -> DataFrame:
    """Count each ``gram`` by label (``blocked``) and holdout flag (``unseen``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = 2 * np.asarray(batch["blocked"]) + np.asarray(batch["unseen"])
            for rows in iter_text_slices(batch["data"], _SLICE_BYTES):
                symbols = _encode_urls(batch["data"][rows])
                grams = _grams(symbols, max_order)
                gram_ids = grams.indices.to_numpy().reshape(-1, len(symbols.values))
                counts = np.bincount(
                    (4 * gram_ids + group_ids[rows].repeat(symbols.lengths)).ravel()
                )
                bins = np.flatnonzero(counts)
                keys = [grams.dictionary.take(bins // 4), bins & 2 > 0, bins & 1 > 0]
                yield pa.record_batch(
                    [*keys, counts[bins]], ["gram", "blocked", "unseen", "n"]
                )

    batch_counts = examples.mapInArrow(
        count_partition, "gram binary, blocked boolean, unseen boolean, n long"
    )
    return batch_counts.groupBy("gram", "blocked", "unseen").agg(F.sum("n").alias("n"))


def _with_log_ratios(
    urls: DataFrame, grams: DataFrame, max_order: int, room: int, work: WorkTables
) -> DataFrame:
    """Add the ``log_ratio`` of each URL in ``data``, using the n-gram counts in ``grams``."""
    n_blocked = F.sum(F.col("n") * F.col("blocked").cast("long")).alias("n_blocked")
    counts = work.keep(grams.groupBy("gram").agg(F.sum("n").alias("count"), n_blocked))
    min_count = get_min_frequent_count(get_count_histogram(counts), room)
    is_frequent = F.col("count") >= min_count
    broadcast_counts = urls.sparkSession.sparkContext.broadcast(
        counts.filter(is_frequent).toArrow()
    )

    keyed_urls = urls.withColumn("digest", F.unhex(F.sha2("data", 256)))
    rare_counts = counts.filter(~is_frequent)
    lookup_urls = (
        keyed_urls.select("digest", "data")
        .filter(F.lit(not rare_counts.isEmpty()))
        .distinct()
    )
    lookup_grams = lookup_urls.mapInArrow(
        partial(_extract_rare_ngrams, broadcast_counts, max_order),
        "digest binary, gram binary",
    )
    rare_by_url = lookup_grams.join(rare_counts, "gram").groupBy("digest")
    rare_by_url = materialize(
        rare_by_url.agg(F.collect_list(F.struct(*counts.columns)).alias("rare"))
    )

    def score_batch(url_bytes: pa.Array, rare_grams: pa.Array) -> pa.Array:
        slices = iter_text_slices(url_bytes, _SLICE_BYTES)
        return pa.concat_arrays(
            [
                _compute_log_ratios(
                    broadcast_counts, max_order, url_bytes[i], rare_grams[i]
                )
                for i in slices
            ]
        )

    log_ratio = F.arrow_udf(score_batch, "double").asNondeterministic()("data", "rare")
    return keyed_urls.join(rare_by_url, "digest", "left").select(
        *urls.columns, log_ratio.alias("log_ratio")
    )


def _extract_rare_ngrams(
    frequent: Broadcast, max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each URL's distinct n-grams that are missing from the broadcast table."""
    for batch in batches:
        for rows in iter_text_slices(batch["data"], _SLICE_BYTES):
            symbols = _encode_urls(batch["data"][rows])
            grams = _grams(symbols, max_order)
            is_frequent = np.asarray(pc.is_in(grams.dictionary, frequent.value["gram"]))
            gram_ids = grams.indices.to_numpy()
            miss_indices = np.flatnonzero(~is_frequent[gram_ids])
            url_indices = symbols.row_of(miss_indices % len(symbols.values))
            url_indices, gram_ids = np.divmod(
                np.unique(url_indices * len(is_frequent) + gram_ids[miss_indices]),
                len(is_frequent),
            )
            digests = batch["digest"][rows].take(url_indices)
            yield pa.record_batch(
                {"digest": digests, "gram": grams.dictionary.take(gram_ids)}
            )


def _compute_log_ratios(
    frequent: Broadcast, max_order: int, urls: pa.Array, rare_grams: pa.Array
) -> pa.Array:
    """Compute each URL's mean log-likelihood ratio, smoothing each order towards the one below.
    Unseen contexts have no effect, so predictions back off to the longest observed context.
    """
    rare_counts = pa.Table.from_arrays(
        rare_grams.flatten().flatten(), schema=frequent.value.schema
    )
    counts, symbols = pa.concat_tables([frequent.value, rare_counts]), _encode_urls(
        urls
    )
    grams = _grams(symbols, max_order)
    counts = counts.drop_columns("gram").take(
        pc.index_in(grams.dictionary, counts["gram"])
    )
    n_total, n_blocked = (column.fill_null(0).to_numpy() for column in counts.columns)
    class_counts = np.stack([n_total - n_blocked, n_blocked])
    probabilities = 1 / (_END + 1)
    for context_ids, gram_ids in grams.indices.to_numpy().reshape(max_order + 1, 2, -1):
        context_counts = class_counts[:, context_ids]
        gram_counts = class_counts[:, gram_ids]
        probabilities = (gram_counts + _SMOOTHING * probabilities) / (
            context_counts + _SMOOTHING
        )
    log_p_allowed, log_p_blocked = np.log(probabilities)
    return pa.array(
        RaggedArray(log_p_blocked - log_p_allowed, symbols.offsets).sums()
        / symbols.lengths
    )


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a score histogram; return the block log-odds slope and intercept."""
    histogram = scored.groupBy(F.round("log_ratio", 3), "blocked").count().collect()
    log_ratios, labels, weights = np.array(sorted(histogram), float).reshape(-1, 3).T
    n_blocked = weights @ labels
    n_allowed = weights @ (1 - labels)
    if not n_blocked or not n_allowed:
        return 1.0, 0.0
    targets = np.where(labels, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2))
    inputs, coefs = np.stack([log_ratios, np.ones_like(log_ratios)]), np.zeros(2)

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, coefs @ inputs) - targets * (coefs @ inputs))

    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(coefs @ inputs / 2)
        hessian = (inputs * weights * p * (1 - p)) @ inputs.T + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs @ (weights * (targets - p)))
        coefs = min(
            [coefs + newton_step / 2**halvings for halvings in range(10)], key=log_loss
        )
    return float(coefs[0]), float(coefs[1])
