"""Tests for the jobs and the pipeline on typical, edge-case and empty corpora."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from adtally.llm import jobs
from adtally.llm.definitions import TEXT_COUNTS_SQL, UNIGRAM_SCORES_SQL, URL_RULES_SQL
from adtally.session import map_concurrently
from tests.llm.support import EDGE_CASE_ROWS, assert_packed, generate_text
from tests.support import assert_matches_sql, values

JOBS = [
    jobs.benchmark_leaks,
    jobs.license_findings,
    jobs.simhash_groups,
    jobs.repeated_passages,
    jobs.quality_verdicts,
    jobs.token_shards,
    jobs.language_model_scores,
    jobs.url_verdicts,
    jobs.packed_sequences,
    jobs.quality_scores,
]
CONFLICTING_COLUMNS = "row doc data kept spans fingerprint contaminated count length score host label".split()
ITEM = generate_text(20, seed=50)
PASSAGE = generate_text(51, seed=51)
ESSAY = generate_text(3000, seed=52)
INJECTED_ROWS = [
    (20, ESSAY),
    (21, ESSAY),
    (22, f"{ESSAY} postscript"),
    (23, f"{generate_text(80, 53)}. {PASSAGE}; {generate_text(80, 54)}"),
    (24, f"{generate_text(80, 55)}: {PASSAGE}, {generate_text(80, 56)}"),
    (25, f"{generate_text(80, 57)} {ITEM} {generate_text(80, 58)}"),
    (26, generate_text(80, 59).upper()),
]


def write_corpus(output_dir: Path, rows: list[tuple]) -> str:
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    lengths = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    tables = {
        "documents": dict(
            doc_id=ids, text=texts, lang=nulls, source=nulls, n_chars=lengths
        ),
        "pages": {"page_id": ids, "url": texts, "html": nulls},
        "labels": {
            "doc_id": ids,
            "quality": pa.array(np.arange(len(rows)) % 2, pa.int32()),
        },
        "benchmark": {
            "item_id": ids,
            "text": pa.array([ITEM] * len(rows), pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | extra_columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_all_jobs_handle_empty_input(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [])
    all_jobs = [*JOBS, corpus_pipeline.run]
    assert map_concurrently(
        spark, lambda job: job(spark, corpus_dir).collect(), all_jobs
    ) == [[]] * len(all_jobs)


def test_all_jobs_return_one_result_per_edge_case_row(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, EDGE_CASE_ROWS)
    for rows in map_concurrently(
        spark, lambda job: job(spark, corpus_dir).collect(), JOBS
    ):
        output_ids = [row[0] for row in rows if not row.asDict().get("piece")]
        assert Counter(output_ids) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)


def test_stages_handle_injected_cases_and_preserve_columns(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [*EDGE_CASE_ROWS, *INJECTED_ROWS])
    docs = jobs.read_table(spark, corpus_dir, "documents")
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    *filter_outputs, chunks = map_concurrently(
        spark, lambda stage: stage(spark, docs, corpus_dir).collect(), stages
    )
    input_rows = Counter(docs.collect())
    assert all(list(rows[0].asDict()) == docs.columns for rows in filter_outputs)

    changed_ids = [
        Counter(row.doc_id for row in (input_rows - Counter(rows)).elements())
        for rows in filter_outputs
    ]
    expected = [
        [1, 2, 3, 4, 5, None, -8, 26],
        [2, 3, 6, None, 21, 22],
        [6, 6, -8, 20, 21, 22, 23, 24],
        [25],
    ]
    assert changed_ids == [Counter(ids) for ids in expected]
    shortened = {row.doc_id: row for row in filter_outputs[2] if row not in input_rows}
    assert {doc_id: row.text for doc_id, row in shortened.items()} == {
        22: " postscript",
        23: INJECTED_ROWS[3][1].replace(f" {PASSAGE}", ""),
        24: INJECTED_ROWS[4][1].replace(f" {PASSAGE}", ""),
    }
    assert all(
        row.n_chars == len(row.text) and row.spans == "extra"
        for row in shortened.values()
    )
    assert sum(chunk.piece == 0 for chunk in chunks) == input_rows.total()


def test_pipeline_packs_documents_that_pass_all_stages(spark, tmp_path):
    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [*EDGE_CASE_ROWS, *INJECTED_ROWS])
    ).collect()
    retained_ids = Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0)
    assert retained_ids == Counter([6, 7, 7, None, 2**62, 20, 23, 24])
    assert_packed(chunks, jobs.SEQUENCE_LENGTH)
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)


def test_text_counts_match_reference_sql(spark, typical):
    assert_matches_sql(
        jobs.quality_verdicts(spark, typical).drop("kept"), TEXT_COUNTS_SQL, typical
    )


def test_url_rules_match_reference_sql(spark, typical):
    verdicts_df = jobs.url_verdicts(spark, typical).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(verdicts_df, URL_RULES_SQL, typical)


def test_unigram_scores_match_reference_sql(spark, typical, tmp_path):
    docs = pq.read_table(f"{typical}/documents.parquet")
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs["doc_id"]]
    pq.write_table(docs, tmp_path / "documents.parquet")
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    pq.write_table(folds, tmp_path / "folds.parquet")
    scores_df = jobs.language_model_scores(spark, str(tmp_path)).drop(
        "score", "bits_per_byte"
    )
    assert_matches_sql(scores_df, UNIGRAM_SCORES_SQL, str(tmp_path))


def test_flags_exactly_the_documents_containing_benchmark_items(spark, typical):
    items = [
        item.text.lower()
        for item in jobs.read_table(spark, typical, "benchmark").collect()
    ]
    texts = values(jobs.read_table(spark, typical, "documents"), "doc_id", "text")
    expected_ids = [
        (i,) for i, text in texts if any(map(text.lower().__contains__, items))
    ]
    assert expected_ids
    assert (
        values(jobs.benchmark_leaks(spark, typical).filter("contaminated"), "doc_id")
        == expected_ids
    )


def test_predicts_held_out_quality_labels(spark, typical):
    scores_df = jobs.quality_scores(spark, typical).filter("held_out")
    labelled_df = scores_df.join(jobs.read_table(spark, typical, "labels"), "doc_id")
    pairs = values(labelled_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [predicted == label for actual, predicted in pairs if actual == label]
            )
            >= 0.9
        )


def test_reports_duplicate_passage_below_removal_threshold(spark, tmp_path):
    result_df = jobs.repeated_passages(spark, write_corpus(tmp_path, INJECTED_ROWS[3:]))
    n_bytes = len(f" {PASSAGE}".encode())
    assert sorted(
        result_df.select("doc_id", "n_removed", "n_repeated", "has_repeat").collect()
    ) == [
        (23, 0, n_bytes, True),
        (24, 0, n_bytes, True),
        (25, 0, 0, False),
        (26, 0, 0, False),
    ]
