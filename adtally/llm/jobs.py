"""Entry points that run each operator on a full corpus table, called as ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.corpus import in_fold, row_key, text_bytes, join_annotations
from adtally.llm.decontamination import flag_contamination
from adtally.llm.licenses import scan_licenses
from adtally.llm.lm_scoring import compute_score_annotations, train_language_model
from adtally.llm.packing import chunk_documents, pack
from adtally.llm.quality_classifier import classify, train_classifier
from adtally.llm.quality_rules import apply_quality_rules
from adtally.llm.repeats import remove_duplicate_substrings, find_duplicate_spans
from adtally.llm.simhash import find_near_duplicate_groups
from adtally.llm.token_files import read_token_files, write_token_files
from adtally.llm.tokenizer import SharedTokenizer
from adtally.llm.unigram import compute_unigram_scores
from adtally.llm.url_filter import UrlRule, filter_urls
from adtally.operators.frames import spread
from adtally.storage.scratch import ScratchDir

SEQUENCE_LENGTH = 2048

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    flagged = flag_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match_cols = ("item_id", "coverage", "reparameterised")
    return flagged.select("doc_id", "contaminated", "n_items", *best_match_cols)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all duplicate substrings of at least 400 bytes.

    A duplicated fifty-word passage is usually below that threshold, so it is only reported:
    ``n_repeated`` counts the bytes in duplicate spans of at least 200 bytes, and ``has_repeat``
    flags the documents that contain one.
    """
    docs = _read_texts(spark, data_dir)
    span_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    repeat_stats = find_duplicate_spans(docs, min_length=200).select(
        "row", span_bytes.alias("n_repeated")
    )
    dedup_stats = remove_duplicate_substrings(docs, min_length=400).select(
        row_key().alias("row"),
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        span_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    joined = (
        dedup_stats.join(repeat_stats, "row", "left")
        .drop("row")
        .fillna(0, ["n_repeated"])
    )
    return joined.withColumn("has_repeat", F.col("n_repeated") > 0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_quality_rules(
        spread(_read_texts(spark, data_dir)), measures=count_cols
    )
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to new shard files, then read back each document's location and checksum."""
    output_dir = ScratchDir(spark).path
    tokenizer = SharedTokenizer(
        spark, _get_vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    write_token_files(_read_texts(spark, data_dir), output_dir, tokenizer)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a word unigram and a context-mixing model.

    Both models are trained on 80% of the documents; the rest are marked ``held_out``.
    """
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(1))
    train_docs = docs.filter(~F.col("held_out"))
    scores = compute_score_annotations(docs, train_language_model(train_docs))
    unigram_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    joined = join_annotations(
        docs, compute_unigram_scores(docs, train_docs).join(scores, "row")
    )
    return joined.select("doc_id", "held_out", *unigram_cols, "score", "bits_per_byte")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to similarity to rule-matched URLs."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_block"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    tokenizer = load_packing_tokenizer(spark, tokenizer_dir)
    chunks = chunk_documents(_read_texts(spark, data_dir), tokenizer, SEQUENCE_LENGTH)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of a positive quality label, with 20% ``held_out``."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    scored = classify(spread(docs), train_classifier(docs, labels.filter(~in_fold(0))))
    predicted = (F.col("score") >= 0.3).cast("int")
    held_out = in_fold(0).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted.alias("predicted"))


def load_packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SharedTokenizer:
    return SharedTokenizer(
        spark, _get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _get_vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
