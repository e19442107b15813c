import math
import random
from collections import Counter

import pytest

from adtally.llm.jobs import URL_RULES
from adtally.llm.url_filter import UrlRule, filter_urls
from adtally.session import create_local_dataframe
from tests.support import values

RULES = [UrlRule("allow", "good.example"), UrlRule("block", "bad.example")]


def pages(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id long, url string")


def generate_urls(host, words, count):
    rng = random.Random(host)
    return [
        f"https://{host}/{'-'.join(rng.sample(words.split(), 3))}/{i}"
        for i in range(count)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?a=/b#c": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
        ),
        "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None),
        "http://É.com/DE/": ("É.com", "/DE/", None),
        "://com/fr/" + "x" * 600_000: ("com", "/fr/" + "x" * 600_000, "com/fr/"),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    result_rows = (
        filter_urls(pages(spark, cases), URL_RULES).orderBy("page_id").collect()
    )
    assert [(row.host, row.path, row.rule) for row in result_rows] == list(
        cases.values()
    )
    assert [row.verdict for row in result_rows[:3]] == ["block", "block", "allow"]
    assert {row.verdict for row in result_rows} == {"allow", "block"}


@pytest.mark.parametrize(
    "options", [{}, {"frequent_grams": 100}, {"frequent_grams": 0}]
)
def test_classifies_unmatched_urls_with_model_trained_on_rule_matches(spark, options):
    safe_words = "science garden recipes history music"
    spam_words = "casino jackpot pills bonus poker"
    matched_urls = generate_urls("good.example", safe_words, 400) + generate_urls(
        "bad.example", spam_words, 150
    )
    unmatched_urls = generate_urls("a.example", safe_words, 50) + generate_urls(
        "b.example", spam_words, 50
    )
    pages_df = pages(spark, matched_urls + unmatched_urls)
    classified_df = filter_urls(pages_df, RULES, max_order=3, **options).filter(
        "rule is null"
    )
    verdicts = set(values(classified_df, "host", "verdict"))
    assert verdicts == {("a.example", "allow"), ("b.example", "block")}

    def extract_ngrams(url):
        padded = f"^^^{url}$"
        return [
            [(padded[i - k : i], padded[i]) for k in range(4)]
            for i in range(3, len(padded))
        ]

    def log_likelihood(url, host):
        ngram_counts = Counter(
            g
            for u in matched_urls
            if host in u
            for ngrams in extract_ngrams(u)
            for g in ngrams
        )
        context_counts = Counter(context for context, _ in ngram_counts.elements())
        total = 0
        for ngrams in extract_ngrams(url):
            p = 1 / 257
            for context, symbol in ngrams:
                p = (ngram_counts[context, symbol] + 4 * p) / (
                    context_counts[context] + 4
                )
            total += math.log(p)
        return total

    for url, log_ratio in values(classified_df, "url", "log_ratio")[::25]:
        exact_log_ratio = log_likelihood(url, "bad.example") - log_likelihood(
            url, "good.example"
        )
        assert log_ratio == pytest.approx(exact_log_ratio / (len(url) + 1))


def test_allows_unmatched_urls_when_training_data_has_one_class(spark):
    result_df = filter_urls(
        pages(spark, ["http://bad.example/"] * 2 + ["http://x.example/"]), RULES
    )
    assert values(result_df, "p_block", "verdict") == [
        (0.5, "allow"),
        (0.5, "block"),
        (0.5, "block"),
    ]
