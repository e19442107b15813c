"""Heuristic quality rules, run as a short-circuit cascade.

A document is rejected if any rule rejects it, so rule order affects only the cost. Each rule is
profiled on a sample to estimate its cost and rejection rate. Rules then run in descending order of
rejections per second, and evaluation stops at the first rule that rejects the document.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.llm.corpus import map_texts, text_bytes, with_struct_fields

# Markup and decorative characters, which are rare in prose.
_SYMBOLS = b"#*$%&|<>"
# Common English insults. Some also have harmless uses, so one alone never rejects a document.
_INSULTS = frozenset(
    b"asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    b"pathetic scum scumbag stupid trash worthless".split()
)
_PUNCTUATION = b"!\"'(),.:;?" + _SYMBOLS
_LETTER_PATTERN = re.compile(rb"[A-Za-z\xc3-\xe1\xe3-\xed]")


class DocumentMetrics:
    """Lazily computed metrics for a single document.

    Words are split on ASCII whitespace, and lines on line feeds.
    """

    def __init__(self, data: bytes) -> None:
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(b"".join(self.words).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:], strict=False))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return len({start + offset for start in starts for offset in range(3)})

    @property
    def n_upper_words(self) -> int:
        """Number of words with at least one uppercase ASCII letter and no lowercase ones."""
        return sum(map(bytes.isupper, self.words))

    @property
    def n_letterless_words(self) -> int:
        return sum(
            not _LETTER_PATTERN.search(word)
            for word in self.words
            if not word.isalpha()
        )

    @cached_property
    def insults(self) -> list[bytes]:
        normalised_words = self.data.lower().translate(None, _PUNCTUATION).split()
        return list(filter(_INSULTS.__contains__, normalised_words))


Rule = Callable[[DocumentMetrics], bool]

# Each rule returns True if the document should be rejected.
RULES: Mapping[str, Rule] = {
    "too_short": lambda doc: doc.n_words < 50,
    "repeated_phrases": lambda doc: 2 * doc.n_repeat_words > doc.n_words,
    "repeated_lines": lambda doc: 2 * doc.n_dup_lines > len(doc.lines),
    "many_symbols": lambda doc: 10 * doc.n_symbols > doc.n_words,
    "odd_word_length": lambda doc: not 2 * doc.n_words
    <= doc.word_chars
    <= 12 * doc.n_words,
    "shouting": lambda doc: 2 * doc.n_upper_words > doc.n_words,
    "few_letters": lambda doc: 10 * doc.n_letterless_words > 3 * doc.n_words,
    "abusive": lambda doc: len(set(doc.insults)) > 1
    and 200 * len(doc.insults) > doc.n_words,
}


class CascadeStep(NamedTuple):
    """A rule in the cascade, with the estimates used to order it."""

    rule: str
    seconds_per_document: float
    rejected_share: float  # Rejection rate among documents that pass all earlier steps


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule in the cascade to reject the document.

    ``measures`` lists :class:`DocumentMetrics` counts to add to every row, including rejected ones.
    The sample and its timings affect only which failed rule is reported, never ``kept``. A null or
    empty text has no words and is rejected as too short. Rows are evaluated independently, so no
    shuffle is needed.
    """
    cascade = [
        (step.rule, rules[step.rule]) for step in plan_cascade(docs, rules, sample_rows)
    ]
    metric_fields = [(name, pa.int64()) for name in measures]
    result_type = pa.struct(
        [*metric_fields, ("kept", pa.bool_()), ("rejected_by", pa.string())]
    )

    def evaluate_document(doc: DocumentMetrics) -> tuple:
        rejected_by = next((name for name, rule in cascade if rule(doc)), None)
        return (
            *(getattr(doc, name) for name in measures),
            rejected_by is None,
            rejected_by,
        )

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_document(DocumentMetrics(data)) for data in texts.to_pylist()],
            result_type,
        )

    ddl_fields = [
        *(f"{name} long" for name in measures),
        "kept boolean",
        "rejected_by string",
    ]
    return with_struct_fields(
        docs, map_texts(evaluate_batch, text_bytes(), ", ".join(ddl_fields))
    )


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int
) -> list[CascadeStep]:
    """Order the rules by profiling each on a random sample of about ``sample_rows`` documents."""
    result_type = pa.list_(
        pa.struct([("rejects", pa.bool_()), ("seconds", pa.float64())])
    )

    def profile_rule(rule: Rule, data: bytes) -> tuple[bool, float]:
        start = time.thread_time()
        return bool(rule(DocumentMetrics(data))), time.thread_time() - start

    def profile_batch(texts: pa.Array) -> pa.Array:
        profiles = [
            [profile_rule(rule, data) for rule in rules.values()]
            for data in texts.to_pylist()
        ]
        return pa.array(profiles, result_type)

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    profile_col = map_texts(
        profile_batch, text_bytes(), "array<struct<rejects boolean, seconds double>>"
    )
    profiles = [
        dict(zip(rules, row[0], strict=True))
        for row in sample.select(profile_col).collect()
    ]
    costs = {
        name: sum(p[name].seconds for p in profiles) / max(len(profiles), 1)
        for name in rules
    }
    return order_rules(
        costs, [{name for name in rules if p[name].rejects} for p in profiles]
    )


def order_rules(
    costs: Mapping[str, float], failures: Sequence[set[str]]
) -> list[CascadeStep]:
    """Order rules greedily by rejections per unit cost among documents not yet rejected.

    ``failures`` holds the rules that each sampled document fails. Rules that only reject documents
    already rejected by earlier rules are placed last, in ascending order of cost.
    """
    steps, remaining_costs = [], dict(costs)
    while remaining_costs:
        rejections = Counter(name for failed_rules in failures for name in failed_rules)
        *_, best_rule = min(
            (-rejections[name] / max(cost, 1e-9), cost, name)
            for name, cost in remaining_costs.items()
        )
        steps.append(
            CascadeStep(
                best_rule,
                remaining_costs.pop(best_rule),
                rejections[best_rule] / max(len(failures), 1),
            )
        )
        failures = [
            failed_rules for failed_rules in failures if best_rule not in failed_rules
        ]
    return steps
