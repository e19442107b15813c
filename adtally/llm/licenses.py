"""License detection using the Dice coefficient over word bigrams, with only Spark SQL functions.

For sets A and B the coefficient is 2|A & B| / (|A| + |B|). It can reach a threshold t only if
t / (2 - t) <= |A| / |B| <= (2 - t) / t, so size is used as a join key to compare each passage only
with templates within those bounds. Applying the same bound to the number of its bigrams in the
template vocabulary filters out ordinary prose before the join. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.corpus import evaluate_once, row_key, join_annotations
from adtally.llm.license_templates import build_standard_templates
from adtally.session import create_local_dataframe

_BLANK_LINE_PATTERN = r"\n[ \t\r#*/;-]*\n"
_SENTENCE_END_PATTERN = r"\n|\. "
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the best-matching ``license``, its ``dice`` coefficient, and all ``licenses`` found.

    ``templates`` holds (license, text) pairs and defaults to the standard templates. They are
    compared with each full text, paragraph and sentence, and with each span of consecutive lines
    or sentences short enough to match a template. Matching ignores case, punctuation and the
    "licence"/"license" spelling. Each passage matches only its closest template, only the best of
    overlapping spans is kept, and ties are broken by license name. Texts without a match,
    including null or empty ones, get null, null and an empty list.
    """
    template_rows = build_standard_templates() if templates is None else templates
    templates_df = create_local_dataframe(
        docs.sparkSession, template_rows, "license string, text string"
    )
    hashed_templates = templates_df.select(
        "license", _hash_bigrams(F.col("text")).alias("template")
    )
    vocabulary_df = hashed_templates.select(F.explode("template")).distinct()
    min_ratio = threshold / (2 - threshold) - _EPSILON

    size = F.size("template")
    allowed_sizes = F.sequence(
        F.ceil(size * min_ratio).cast("int"), F.floor(size / min_ratio).cast("int")
    )
    templates_by_size = hashed_templates.filter(size > 0).withColumn(
        "size", F.explode(allowed_sizes)
    )
    vocabulary = [row[0] for row in vocabulary_df.collect()]
    max_template_words = (
        templates_df.select(F.max(F.size(_extract_words(F.col("text"))))).first()[0]
        or 0
    )
    spans = _extract_candidate_spans(
        docs, vocabulary, min_ratio, int(max_template_words / min_ratio) + 1
    )
    passages = _extract_candidate_blocks(docs, vocabulary, min_ratio).unionByName(
        spans, allowMissingColumns=True
    )
    dice = 2 * F.size(F.array_intersect("template", "known")) / (F.col("size") + size)
    matches = passages.join(F.broadcast(templates_by_size), "size").withColumn(
        "dice", dice
    )

    passage_keys = ["first", "last", "size", "known"]
    best_match = F.min(
        F.struct((-F.col("dice")).alias("rank"), "license", "first", "last", "dice")
    )
    by_passage = matches.filter(F.col("dice") >= threshold).groupBy(
        "row", *passage_keys
    )
    annotations_df = (
        by_passage.agg(best_match.alias("match"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
        .select(
            "row",
            F.col("matches")[0]["license"].alias("license"),
            F.col("matches")[0]["dice"].alias("dice"),
            F.sort_array(
                F.array_distinct(_drop_overlapping_matches(F.col("matches"))["license"])
            ).alias("licenses"),
        )
    )
    return join_annotations(docs, annotations_df).withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a better one, as part of a notice can resemble another license."""

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        overlaps = F.exists(
            acc, lambda x: (x.first <= match.last) & (match.first <= x.last)
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(match)))

    return F.aggregate(matches, F.slice(matches, 1, 0), append_if_disjoint)


def _extract_candidate_blocks(
    docs: DataFrame, vocabulary: Sequence[int], min_ratio: float
) -> DataFrame:
    """Return a candidate row for each full text and paragraph that could match a template."""
    text = F.col("text").cast("string")
    block = F.explode(F.array_union(F.array(text), F.split(text, _BLANK_LINE_PATTERN)))
    blocks = docs.select(row_key().alias("row"), "text").select(
        "row", block.alias("block")
    )
    return blocks.select(
        "row", _build_candidate(_hash_bigrams(F.col("block")), vocabulary, min_ratio)
    )


def _extract_candidate_spans(
    docs: DataFrame, vocabulary: Sequence[int], min_ratio: float, max_words: int
) -> DataFrame:
    """Return a candidate row for each span of consecutive segments that could match a template.

    Texts are split into segments at line and sentence ends. ``first`` and ``last`` are the span's
    inclusive segment indices.
    """

    def hash_segments(segments: Column) -> Column:
        def hash_segment(words: Column, i: Column) -> Column:
            # One bigram ends at each word; the first starts in the previous segment.
            prev_word = F.try_element_at(F.get(segments, i - 1), F.lit(-1))
            bigrams = F.transform(
                words,
                lambda word, j: F.xxhash64(
                    F.coalesce(F.get(words, j - 1), prev_word), word
                ),
            )
            return evaluate_once(bigrams, add_known_bigrams)

        return F.transform(segments, hash_segment)

    def add_known_bigrams(bigrams: Column) -> Column:
        known_bigrams = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        return F.struct(bigrams.alias("bigrams"), known_bigrams.alias("known"))

    def build_totals(*values: Column) -> Column:
        return F.struct(
            *map(
                lambda col, name: col.alias(name), values, ["pieces", "words", "known"]
            )
        )

    def extend_span(acc: Column, segment: Column) -> Column:
        n_words = acc.words + F.size(segment.bigrams)
        fits = ((acc.pieces == 0) | (n_words <= max_words)).cast("int")
        return build_totals(
            acc.pieces + fits, n_words, acc.known + fits * F.size(segment.known)
        )

    def find_longest_spans(segments: Column) -> Column:
        def find_longest_span_from(segment: Column, i: Column) -> Column:
            def build_span_if_viable(totals: Column) -> Column:
                min_size = F.size(F.array_distinct(segment.bigrams)) - 1
                span_bigrams = F.slice(segments, i + 1, totals.pieces)["bigrams"].alias(
                    "pieces"
                )
                return F.when(
                    totals.known >= min_size * min_ratio,
                    F.struct(i.alias("first"), span_bigrams),
                )

            # Starting at a segment that contributes no known bigram only lowers a span's score.
            next_segment = F.get(segments, i + 1)
            can_start = (F.size(segment.known) > 0) | (
                F.get(next_segment.known, 0) == next_segment.bigrams[0]
            )
            lookahead = F.slice(segments, i + 1, max_words)
            zero_totals = build_totals(*[F.lit(0)] * 3)
            return F.when(
                can_start,
                F.aggregate(lookahead, zero_totals, extend_span, build_span_if_viable),
            )

        return F.array_compact(F.transform(segments, find_longest_span_from))

    words = F.transform(
        F.split(F.col("text").cast("string"), _SENTENCE_END_PATTERN), _extract_words
    )
    segments = evaluate_once(F.filter(words, lambda x: F.size(x) > 0), hash_segments)
    keyed_docs = docs.select(row_key().alias("row"), "text")
    longest_spans = keyed_docs.select(
        "row", F.inline(evaluate_once(segments, find_longest_spans))
    )
    spans = longest_spans.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.size("pieces")))
    )
    flat_bigrams = F.flatten(F.slice("pieces", 1, F.col("length")))
    bigrams = F.array_distinct(F.filter(flat_bigrams, lambda _, i: i > 0))
    last = (F.col("first") + F.col("length") - 1).alias("last")
    return spans.select(
        "row", "first", last, _build_candidate(bigrams, vocabulary, min_ratio)
    )


def _build_candidate(
    bigrams: Column, vocabulary: Sequence[int], min_ratio: float
) -> Column:
    """Emit a passage's ``size`` and ``known`` (in-vocabulary) bigrams if it could match."""

    def build_candidate_array(bigrams: Column) -> Column:
        known_bigrams = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        candidate = F.struct(
            F.size(bigrams).alias("size"), known_bigrams.alias("known")
        )
        return F.filter(
            F.array(candidate),
            lambda x: F.size(x.known) >= F.greatest(x.size * min_ratio, F.lit(1)),
        )

    # Use a generator because a row filter would make Spark compute the bigrams twice.
    return F.inline(evaluate_once(bigrams, build_candidate_array))


def _extract_words(text: Column) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised, F.lit(_WORD_PATTERN), 0)


def _hash_bigrams(text: Column) -> Column:
    """Return the distinct bigrams of normalised words as 64-bit hashes."""

    def hash_word_pairs(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.array_distinct(
            F.transform(next_words, lambda word, i: F.xxhash64(words[i], word))
        )

    return evaluate_once(_extract_words(text), hash_word_pairs)
