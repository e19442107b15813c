import time

from adtally.llm.quality_rules import (
    RULES,
    DocumentMetrics,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, values

CLEAN_TEXT = generate_text(200, seed=40)
WORDS = CLEAN_TEXT.split()
# Synthetic low-quality and abusive texts, each built to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:40] * 3),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 5,
    "many_symbols": " ".join(f"{word}##" for word in WORDS),
    "odd_word_length": " ".join(word * 6 for word in WORDS),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(f"{word} {100 + i}" for i, word in enumerate(WORDS)),
    "abusive": f"{CLEAN_TEXT} you stupid Idiot!",
}


def get_failed_rules(text):
    return [
        name
        for name, rejects in RULES.items()
        if rejects(DocumentMetrics((text or "").encode()))
    ]


def test_each_rule_rejects_only_its_target_text():
    assert (
        get_failed_rules(CLEAN_TEXT)
        == get_failed_rules(f"{CLEAN_TEXT} take the trash out, all trash")
        == []
    )
    assert {
        name: get_failed_rules(text) for name, text in LOW_QUALITY_TEXTS.items()
    } == {n: [n] for n in RULES}


def test_document_metrics_for_short_text():
    metrics = DocumentMetrics("a b c\n \na b c\n \né | <x>\r\na b c\r".encode())
    counts = (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    )
    assert counts == (11, 15, 3, 1, 9)


def test_cascade_keeps_documents_that_pass_all_rules(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values(), 100)]
    result_df = apply_quality_rules(documents(spark, rows), sample_rows=5)
    assert_same_rows(
        values(result_df, "doc_id", "kept"),
        [(i, not get_failed_rules(t)) for i, t in rows],
    )
    assert all(
        row.rejected_by in (get_failed_rules(row.text) or [None])
        for row in result_df.collect()
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"dear": 10.0, "cheap": 1.0, "echo": 1.5, "idle": 0.1}
    failures = [{"cheap", "echo", "dear"}] * 2 + [{"dear"}] * 4 + [set()] * 4
    steps = order_rules(costs, failures)
    assert [(step.rule, step.rejected_share) for step in steps] == [
        ("cheap", 0.2),
        ("dear", 0.5),
        ("idle", 0.0),
        ("echo", 0.0),
    ]


def test_rule_profiled_as_slow_runs_last(spark):
    def slow_rule(doc):
        deadline = time.thread_time() + 0.003
        while time.thread_time() < deadline:
            pass
        return doc.n_words < 2

    rules = {"slow": slow_rule, "fast": lambda doc: doc.n_words < 2}
    docs_df = documents(spark, enumerate(["one", "two words"] * 10))
    assert [step.rule for step in plan_cascade(docs_df, rules, 100)] == ["fast", "slow"]
    assert set(values(apply_quality_rules(docs_df, rules), "rejected_by")) == {
        (None,),
        ("fast",),
    }
