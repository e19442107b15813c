"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last return the retained rows and preserve the input columns, regardless of their
names. Nulls outside ``text`` pass through, null text is treated as empty, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.corpus import WorkTables
from adtally.llm.decontamination import flag_contamination
from adtally.llm.jobs import SEQUENCE_LENGTH, load_packing_tokenizer, read_table
from adtally.llm.packing import chunk_documents, pack
from adtally.llm.quality_rules import apply_quality_rules
from adtally.llm.repeats import remove_duplicate_substrings
from adtally.llm.simhash import drop_near_duplicates
from adtally.operators.frames import spread
from adtally.storage.scratch import scratch_scope

# Fifty words of prose at a conservative four bytes per word.
REPEAT_BYTES = 200


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including empty ones."""
    return _unnest_doc_columns(
        apply_quality_rules(spread(_nest_doc_columns(docs))).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long duplicate substrings and update ``n_chars``.

    Documents that lose all their words are dropped; those without duplicates are unchanged.
    """
    is_unchanged = F.size("spans") == 0
    kept_text = F.col("kept_text")
    deduped_df = remove_duplicate_substrings(
        _nest_doc_columns(docs), REPEAT_BYTES
    ).filter(is_unchanged | kept_text.rlike(r"\S"))
    updates = {"text": F.when(is_unchanged, F.col("text")).otherwise(kept_text)}
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("doc.n_chars")).otherwise(
            F.length(kept_text)
        )
        updates["doc"] = F.col("doc").withField("n_chars", n_chars)
    return _unnest_doc_columns(deduped_df.withColumns(updates))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = flag_contamination(
        _nest_doc_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unnest_doc_columns(flagged_df.filter(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset``."""
    packed_df = pack(
        chunk_documents(docs, load_packing_tokenizer(spark), SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = None
    for _, stage in STAGES:
        stage_tables = WorkTables(spark)
        with scratch_scope(spark):
            docs = stage_tables.keep(stage(spark, docs, sf_dir))
        if previous_tables:
            previous_tables.discard()
        previous_tables = stage_tables
    return docs


def _nest_doc_columns(docs: DataFrame) -> DataFrame:
    """Nest each row, with its text blanked, in ``doc`` so operators cannot overwrite its columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )


def _unnest_doc_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")
