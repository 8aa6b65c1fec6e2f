"""Tests for URL rules (against hand-written cases) and the language models for unmatched URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from clickmill.llm import url_filter
from clickmill.llm.frames import with_looked_up
from clickmill.llm.queries import URL_RULES
from clickmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import PAGES_SCHEMA, add_conflicting_columns
from tests.made_up import table

SUFFIX_RULES = [Rule(ALLOW, "example"), Rule(BLOCK, "invalid")]
WORDS = {
    ALLOW: "library garden school museum news".split(),
    BLOCK: "w1n-big jackp0t xx-pills 777bet qqq".split(),
}
EXPECTED_BY_URL = {
    "HTTP://WWW.Example.COM/en/A?b#c": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://awww.example.com/en/x": (
        "awww.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://net/es/\n://y": ("net", "/es/\n://y", "net/es/", BLOCK),
    "http://É.example.com?/en/": ("É.example.com", "", None, None),
    "http://example.com:80/": ("example.com:80", "/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(spark, urls):
    return add_conflicting_columns(table(spark, enumerate(urls), PAGES_SCHEMA))


def generate_urls(verdict: str, tld: str, count: int) -> list[str]:
    random_word = partial(random.Random(verdict + tld).choice, WORDS[verdict])
    return [
        f"http://{random_word()}{random_word()}.{tld}/{random_word()}/{n}"
        for n in range(count)
    ]


def char_ngrams(address: str, order: int) -> list[tuple[str, str]]:
    padded = "\x02" * order + address + "\x03"
    return [
        (padded[start : start + order], padded[start + order])
        for start in range(len(address) + 1)
    ]


def log_likelihood(address: str, examples: list[str], order: int) -> float:
    """Return the per-character log-likelihood using a reference implementation of Witten-Bell smoothing."""
    counts_by_context = defaultdict(Counter)
    total = 0.0
    for context, character in (
        ngram for example in examples for ngram in char_ngrams(example, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    for context, character in char_ngrams(address, order):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(address) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    result = apply_rules(make_pages_df(spark, EXPECTED_BY_URL), URL_RULES).drop(
        "address"
    )
    assert_same_rows(
        result,
        [
            (page_id, *expected)
            for page_id, expected in enumerate(EXPECTED_BY_URL.values())
        ],
    )


def test_models_classify_unmatched_urls_without_overriding_rules(spark):
    groups = [
        (ALLOW, "example", 150),
        (BLOCK, "invalid", 150),
        (ALLOW, "test", 20),
        (BLOCK, "test", 20),
    ]
    cases = [
        (url, verdict)
        for verdict, *rest in groups
        for url in generate_urls(verdict, *rest)
    ]
    cases += [
        *cases[-1:] * 100,
        ("http://777bet.example/qqq", ALLOW),
        ("http://a.test/" + "777bet" * 20_000, BLOCK),
    ]
    classified = classify_urls(
        make_pages_df(spark, [url for url, _ in cases]), SUFFIX_RULES
    )
    assert_same_rows(
        classified.select("page_id", "verdict"),
        [(n, verdict) for n, (_, verdict) in enumerate(cases)],
    )


@pytest.mark.parametrize(
    ("order", "broadcast_bytes"), [(4, 1 << 20), (4, 5000), (0, 1 << 20)]
)
def test_log_likelihood_ratios_match_reference_regardless_of_broadcast_threshold(
    spark, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr(
        url_filter,
        "with_looked_up",
        lambda *args: with_looked_up(*args[:4], broadcast_bytes),
    )
    examples = {
        ALLOW: [*generate_urls(ALLOW, "example", 30), "😀é\n😀é"],
        BLOCK: generate_urls(BLOCK, "invalid", 30),
    }
    rows = [
        (address, verdict)
        for verdict, addresses in examples.items()
        for address in addresses
    ]
    model = UrlModel.counted(
        table(spark, rows, "address string, verdict string"), order
    )
    test_addresses = [
        *generate_urls(ALLOW, "test", 5),
        *examples[BLOCK][:5] * 3,
        "",
        "😀é\r\n😀😀",
        "\x02\x03 ",
        "q" * 900,
    ]
    result = model.with_ratio(
        table(spark, [(address,) for address in test_addresses], "address string")
    ).collect()
    assert Counter(row.address for row in result) == Counter(test_addresses)
    for address, ratio in result:
        allow_log_prob, block_log_prob = (
            log_likelihood(address, addresses, order) for addresses in examples.values()
        )
        assert ratio == pytest.approx(block_log_prob - allow_log_prob, abs=1e-8)


def test_probabilities_sum_to_one(spark):
    urls = [*generate_urls(ALLOW, "example", 40), *generate_urls(BLOCK, "invalid", 40)]
    model = fit_url_model(apply_rules(make_pages_df(spark, urls), SUFFIX_RULES))
    ngrams = [
        (context + chr(code_point), 1)
        for context in ("libr", "ckp0", "????", "??ga")
        for code_point in range(256)
    ]
    probabilities = model.chances(table(spark, ngrams, "gram string, uses bigint"))
    totals = (
        probabilities.groupBy(F.substring("gram", 1, 4)).sum(ALLOW, BLOCK).collect()
    )
    assert model.slope > 0 and [
        total for row in totals for total in row[1:]
    ] == pytest.approx([1] * 8)


def test_allows_unmatched_urls_when_one_class_has_no_examples(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        *enumerate(generate_urls(BLOCK, "invalid", 30), 2),
    ]
    unmatched = classify_urls(table(spark, rows, PAGES_SCHEMA), SUFFIX_RULES).filter(
        "rule IS NULL"
    )
    assert_same_rows(
        unmatched, [(page_id, "", "", None, ALLOW, 0.5) for page_id in (None, 1, 1)]
    )
