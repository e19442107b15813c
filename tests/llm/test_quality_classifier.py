import numpy as np

from adtally.llm.quality_classifier import TrainingConfig, classify, train_classifier
from adtally.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import values

SMALL_TRAINING_CONFIG = TrainingConfig(table_bits=16, min_updates=600)


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, label int")


def example(i):
    """Return a (doc_id, text) row: clean for odd IDs, with "zz" appended to every tenth word for even IDs."""
    words = generate_text(100, seed=i).split()
    return i, " ".join(w if i % 2 or k % 10 else f"{w}zz" for k, w in enumerate(words))


def test_detects_subword_pattern_in_unseen_documents(spark):
    docs_df = documents(spark, map(example, range(500)))
    model = train_classifier(
        docs_df, labels(spark, [(i, i % 2) for i in range(400)]), SMALL_TRAINING_CONFIG
    )
    scores = values(classify(docs_df.filter("doc_id >= 400"), model), "doc_id", "score")
    assert np.mean([(score > 0.5) == i % 2 for i, score in scores]) >= 0.97


def test_capped_training_sample_is_independent_of_order_and_partitioning(spark):
    rows = list(map(example, range(60)))
    label_rows = [(i, i % 2) for i in range(200)]
    capped_config = SMALL_TRAINING_CONFIG._replace(max_rows=20, min_updates=50)
    model = train_classifier(
        documents(spark, rows), labels(spark, label_rows), capped_config
    )
    reordered_model = train_classifier(
        documents(spark, rows[::-1]).repartition(3),
        labels(spark, label_rows[::-1]),
        capped_config,
    )
    assert model.embeddings.any() and np.array_equal(
        model.embeddings, reordered_model.embeddings
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    label_rows = [
        (1, 0),
        (4, None),
        (5, 7),
        (6, 1),
        (6, 1),
        (7, 1),
        (7, 0),
        (None, 1),
        (2**62, 1),
    ]
    model = train_classifier(
        docs_df,
        labels(spark, label_rows),
        SMALL_TRAINING_CONFIG._replace(min_updates=20),
    )
    scored_rows = classify(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5])
    model = train_classifier(docs_df, labels(spark, []))
    assert set(values(classify(docs_df, model), "score")) == {(0.5,)}
