import random
import re
import textwrap
from itertools import pairwise

from adtally.llm.license_templates import build_standard_templates
from adtally.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, values

# Synthetic notices mapped to their expected licenses.
NOTICES = {
    "Released under the MIT Licence.": "MIT",
    "Copyright 2031 Nobody. ALL RIGHTS RESERVED!": "Proprietary",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This code is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "\n# Redistribution and use in source and binary forms, with or\n# without changes, are "
    "permitted provided that the\n# following conditions are met:\n#": "BSD",
    "This work is licensed under the Imaginary License.": None,
    "She studied at MIT and lost her driving license under the sofa.": None,
}


def bigrams(text):
    return set(pairwise(re.findall(r"[a-z0-9]+", text.lower())))


def test_detects_notices_embedded_in_text(spark):
    rows = [
        (100 + i, f"{generate_text(50, i)}\n{text}\n{generate_text(9, i)}")
        for i, text in enumerate(NOTICES)
    ]
    scanned_df = scan_licenses(documents(spark, [*rows, *EDGE_CASE_ROWS]))
    expected = [
        *enumerate(NOTICES.values(), 100),
        *((doc_id, None) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    assert_same_rows(
        values(scanned_df, "doc_id", "license", "licenses"),
        [(doc_id, name, [name] if name else []) for doc_id, name in expected],
    )
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def test_detects_notices_spanning_lines_or_sentences_without_blank_lines(spark):
    longest_templates = dict(
        sorted(build_standard_templates(), key=lambda template: len(template[1]))
    )
    notices = [
        ([name], textwrap.fill(longest_templates[name], width))
        for name in longest_templates
        for width in (15, 60, 999)
    ]
    notices.append(
        (["MIT", "Proprietary"], f"All rights\nreserved.\n{longest_templates['MIT']}")
    )
    rows = [
        (i, f"{generate_text(90, i)}\n{text}\n{generate_text(90, 0)}")
        for i, (_, text) in enumerate(notices)
    ]
    actual = values(scan_licenses(documents(spark, rows)), "doc_id", "licenses", "dice")
    assert_same_rows(actual, [(i, names, 1.0) for i, (names, _) in enumerate(notices)])


def test_candidate_pruning_matches_brute_force(spark):
    rng = random.Random(0)
    template_texts = [
        " ".join(rng.choices("abcde", k=rng.randint(1, 12))) for _ in range(20)
    ]
    templates = [
        (f"L{i:02}", template_text) for i, template_text in enumerate(template_texts)
    ]
    rows = [
        (i, " ".join(rng.choices("abcdef", k=rng.randint(2, 20)))) for i in range(500)
    ]

    def find_best_match(text):
        doc_bigrams = bigrams(text)
        neg_dice, name = min(
            (
                -2
                * len(doc_bigrams & bigrams(template_text))
                / (len(doc_bigrams) + len(bigrams(template_text))),
                name,
            )
            for name, template_text in templates
        )
        return (name, -neg_dice) if -neg_dice >= 0.5 else (None, None)

    scanned_df = scan_licenses(documents(spark, rows), templates, threshold=0.5)
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in rows]
    assert_same_rows(values(scanned_df, "doc_id", "license", "dice"), expected)


def test_each_template_maps_to_one_license():
    license_by_bigrams = {}
    for name, template_text in build_standard_templates():
        assert (
            license_by_bigrams.setdefault(frozenset(bigrams(template_text)), name)
            == name
        )
