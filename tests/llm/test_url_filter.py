"""Tests for URL rule matching and the tree model on held-out URLs. All URLs are synthetic."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.results import evaluate_expression, collect_sorted_rows
from wardline.llm import url_filter
from wardline.llm.queries import URL_RULES
from wardline.llm.url_filter import Rule, fit_url_model, classify_urls
from wardline.sources.tables import create_small_dataframe


def create_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id bigint, url string")


def create_labelled_urls_df(spark, rows):
    return create_small_dataframe(spark, rows, "url string, blocked boolean")


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    """Generate benign URLs and three kinds of blocked URL, each detectable by a different feature."""
    rng, rows = random.Random(seed), []
    for _ in range(150):
        host, folder, page = generate_text(3, rng.random()).split()
        random_host = "".join(
            rng.choices(string.ascii_lowercase + string.digits * 2, k=14)
        )
        rows += [
            (f"https://{host}.example.org/{folder}/{page}.html", False),
            (f"http://www.{host}.example.com/{page}?p={rng.randrange(99)}", False),
            (f"http://{random_host}.example.com/{page}", True),
            (f"http://{host}.example.com/{page}?a=1&b={folder}&c=3&d=4", True),
            (f"https://{host}.example.org/{folder}/{page}.exe", True),
        ]
    return rows


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        create_labelled_urls_df(spark, [(None, True), ("http://a.example", None)])
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    expected = {
        "http://W.Example.ORG/es/x?q=/a": (
            "w.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#/b": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "x://com/de/\n://y": ("com", "/de/\n://y", "com/de/", "block"),
        "http://É.org?next=/": ("É.org", "", None, "allow"),
        "http://a.org:80/": ("a.org:80", "/", None, "allow"),
        "http://a.com/fr/"
        + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        with_conflicting_columns(create_pages_df(spark, expected)), untrained, URL_RULES
    )
    assert [row[1:5] for row in collect_sorted_rows(classified_df)] == list(
        expected.values()
    )


def test_handles_rule_ties_duplicates_null_ids_and_empty_input(spark, untrained):
    rules = [Rule("block", "a.net", "/"), Rule("allow", "net", "/xy")]
    pages_df = create_small_dataframe(
        spark, [(None, "http://a.net/xy")] * 2, "page_id bigint, url string"
    )
    classified_df = classify_urls(pages_df, untrained, rules)
    assert (
        collect_sorted_rows(classified_df, "page_id", "verdict")
        == [(None, "block")] * 2
    )
    assert classify_urls(create_pages_df(spark, []), untrained).isEmpty()


def test_tree_model_classifies_held_out_urls_without_python_udfs(
    spark, large_scale, capsys
):
    model = fit_url_model(
        with_conflicting_columns(
            create_labelled_urls_df(spark, generate_labelled_urls(1))
        ),
        max_urls=500,
        n_trees=5,
    )
    urls, labels = zip(*generate_labelled_urls(2))
    classified_df = classify_urls(create_pages_df(spark, urls), model)
    predictions = [
        verdict == "block"
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ]
    assert sum(map(bool.__eq__, predictions, labels)) >= 0.98 * len(labels)
    classified_df.explain()
    assert not re.search("Python|Pandas|UDF", capsys.readouterr().out)


def test_model_trained_on_single_class_predicts_that_class(spark):
    model = fit_url_model(create_labelled_urls_df(spark, [("http://a.example/", True)]))
    assert collect_sorted_rows(
        classify_urls(create_pages_df(spark, ["http://b.test/"]), model), "verdict"
    ) == [("block",)]


def test_seed_labels_match_only_whole_words_in_host(spark):
    urls = ["http://Free-BETS.example/", "http://alphabets.example/casino", None]
    labelled_df = url_filter.label_by_host_terms(create_pages_df(spark, urls))
    assert [row.blocked for row in labelled_df.collect()] == [True, False, False]


def test_entropy_matches_shannon_formula(spark):
    texts = [("",), ("aaaa",), ("ab😀c",), ("aab",)]
    actual = evaluate_expression(
        spark, url_filter.entropy(F.col("text")), "text string", texts
    )
    assert actual == pytest.approx([0, 0, 2, math.log2(3) - 2 / 3])
