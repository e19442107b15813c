import pyarrow as pa
import pytest

from adtally.llm.decontamination import find_leaks, flag_contamination
from adtally.llm.templates import NAME, NUMBER, PRONOUN, UNIT, WORD, Tokens
from adtally.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import values

# These questions are synthetic and do not come from a real benchmark.
QUESTION_TEMPLATE = (
    "{a} walks {n} {unit} to the lake with {b}. Then {c} walks back alone while {d} rests. "
    "If the way back is also {m} {unit}, how many {unit} does {pronoun} walk in all?"
)
ORIGINAL_SLOTS = dict(
    a="Tom", b="Ann", c="Tom", d="Ann", n=3, m=3, unit="miles", pronoun="he"
)
CHANGED_SLOTS = dict(
    a="Zoë",
    b="Raj",
    c="Zoë",
    d="Raj",
    n="1,200.5",
    m="1,200.5",
    unit="km",
    pronoun="she",
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format(**ORIGINAL_SLOTS)),
    (1, QUESTION_TEMPLATE.format(**ORIGINAL_SLOTS)),
    (2, "Which river flows through Lima?"),
    (3, "Add 11 + 12 + 13 + 14 + 15 + 16 + 17 + 18 + 19"),
    (4, "One"),
    (5, None),
    (6, f"What is the mean of {list(range(20))}?"),
    (None, "春眠不觉晓处处闻啼鸟夜来风雨声"),
]
CONTAMINATED_CASES = {
    "verbatim": (QUESTION_TEMPLATE.format(**ORIGINAL_SLOTS), 1, False),
    "shouted": (
        QUESTION_TEMPLATE.format(**ORIGINAL_SLOTS).upper().replace(" ", " \n"),
        1,
        False,
    ),
    "new values": (QUESTION_TEMPLATE.format(**CHANGED_SLOTS), 1, True),
    "new numbers, lower-cased": (
        QUESTION_TEMPLATE.format(**ORIGINAL_SLOTS).replace("3", "ten").lower(),
        1,
        True,
    ),
    "a word added": (
        QUESTION_TEMPLATE.format(**CHANGED_SLOTS).replace("alone", "all alone"),
        1,
        True,
    ),
    "short item": ("“Which river flows through Cairo?”", 2, True),
    "figures as they stand": (BENCHMARK_ITEMS[3][1], 3, False),
    "other figures": ("Add 21 + 22 + 23 + 24 + 25 + 26 + 27 + 28 + 29", 3, True),
    "a long list of other figures": (
        f"What is the mean of {list(range(50, 70))}?",
        6,
        True,
    ),
    "without spaces": (f"诗云{BENCHMARK_ITEMS[-1][1]}。", None, False),
}
CLEAN_CASES = {
    "slots filled at random": QUESTION_TEMPLATE.format(
        **CHANGED_SLOTS | dict(c="Eve", d="Bo", m=7)
    ),
    "two people made one": QUESTION_TEMPLATE.format(
        **CHANGED_SLOTS | dict(b="Zoë", d="Zoë")
    ),
    "a table of figures": "21 22 23 24 25 26 27 28 29 30 31 32 33 34 35",
    "figures behind another word": "Count 21 + 22 + 23 + 24 + 25 + 26 + 27 + 28 + 29",
    "a stock phrase": "how many days does she walk in all",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def flagged(spark, benchmark):
    texts = {name: case[0] for name, case in CONTAMINATED_CASES.items()} | CLEAN_CASES
    rows = [
        (9, f"{generate_text(30, 1)} {text} {generate_text(30, 2)}", name)
        for name, text in texts.items()
    ]
    rows += [(*row, f"odd {i}") for i, row in enumerate(EDGE_CASE_ROWS)]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, name string")
    result = flag_contamination(docs, benchmark).collect()
    assert len(result) == len(rows)
    return {row.name: row for row in result}


@pytest.mark.parametrize("name", CONTAMINATED_CASES)
def test_flags_contaminated_document(flagged, name):
    row = flagged[name]
    assert (row.contaminated, row.n_items) == (True, 1)
    assert (row.item_id, row.reparameterised) == CONTAMINATED_CASES[name][1:]
    assert row.coverage == 1


def test_does_not_flag_clean_documents(flagged):
    assert {
        name for name, row in flagged.items() if row.contaminated
    } == CONTAMINATED_CASES.keys()


def test_matches_template_instances_independently_in_long_document(spark, benchmark):
    text = f"{QUESTION_TEMPLATE.format(**ORIGINAL_SLOTS)} {generate_text(250_000, 3)} {QUESTION_TEMPLATE.format(**CHANGED_SLOTS)}"
    leaks_df = find_leaks(documents(spark, [(1, text)]), benchmark)
    assert values(leaks_df, "doc_id", "item_id", "coverage", "reparameterised") == [
        (1, 1, 1.0, True)
    ]


def test_tokenization_assigns_kinds_and_respects_text_boundaries():
    tokens = Tokens.of(pa.array(["If Émile ran 2.5km—she did 4", None, ".5 x"]))
    assert tokens.words.lengths.tolist() == [8, 0, 2]
    first_text_kinds = [WORD, NAME, WORD, NUMBER, UNIT, PRONOUN, WORD, NUMBER]
    assert tokens.kinds.tolist() == [*first_text_kinds, NUMBER, WORD]
