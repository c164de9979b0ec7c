"""Test secret scanning. All keys and passwords here are synthetic, not real credentials."""

import random
import re
import statistics
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import evaluate_expression, collect_sorted_rows
from wardline.llm import queries
from wardline.llm.randomness import ENCODINGS, run_randomness_tests
from wardline.llm.secret_scan import find_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NOT_SECRETS = """
    internationalization Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean
    get_default_connection_timeout usr/share/doc/packages/readme MAXIMUM_NUMBER_OF_RETRIES
    abcdefghijklmnopqrstuvwxyz0123456789 zzzzzzzzzzzzzzzzzzzzzzzz ------------------------
    state-of-the-art-performance 11111111112222222222 convertUtf8ToBase64String
""".split()


def expected_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def collect_secret_spans(docs) -> list[list[tuple]]:
    return [list(map(tuple, row.spans)) for row in find_secrets(docs).collect()]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(5)
    parts = ["Token", "API_key", "paſswd", "secret", *"=:\"' \n😀"]
    parts += ["AKIA", "Q7" * 8, "0af" * 4, "x.y"]
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(300)]
    rows += [
        (0, "token:token:abcdefg"),
        (0, f"😀 token='{'a1' * 12}' " * 3000),
        *edge_case_rows(),
    ]
    actual = collect_secret_spans(with_conflicting_columns(documents(spark, rows)))
    expected = [expected_pattern_spans(text) for _, text, *_ in rows]
    assert [
        [span for span in spans if span[0] != "random"] for spans in actual
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        REFERENCE_PATTERNS
    )


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    texts = ["😀 Api_Key' : 'abcdef'", "password = abcde", f"token=AKIA{'Q7' * 8}"]
    assert collect_secret_spans(documents(spark, enumerate(texts))) == [
        [("assign", 2, 20)],
        [],
        [("assign", 0, 26), ("access", 6, 26)],
    ]


@pytest.mark.parametrize("encoding", ["base16_upper", "base32", "base64"])
def test_scores_are_standardized_for_uniform_random_keys(spark, encoding):
    results = evaluate_expression(
        spark,
        run_randomness_tests(F.col("key")),
        "key string",
        [*zip(keys(encoding, 400, 500))],
    )
    assert {row.encoding for row in results} == {encoding}
    for test_name in ("uniformity", "runs", "serial"):
        scores = [row[test_name] for row in results]
        assert statistics.fmean(scores) == pytest.approx(0, abs=0.15)
        assert statistics.stdev(scores) == pytest.approx(1, abs=0.15)


def test_detects_random_keys_and_ignores_words(spark):
    random_keys = [key for encoding in ENCODINGS for key in keys(encoding, 40, 40)]
    texts = [f"é {token}." for token in random_keys] + [
        *NOT_SECRETS,
        generate_text(5000, 1).replace(" ", ""),
    ]
    spans_per_doc = collect_secret_spans(documents(spark, enumerate(texts)))
    is_detected = [
        [span[1:] for span in spans] == [(2, 42)]
        for spans in spans_per_doc[: len(random_keys)]
    ]
    assert sum(is_detected) >= 0.97 * len(random_keys)
    assert not any(spans_per_doc[len(random_keys) :])


def test_detects_keys_with_prefix_path_or_padding(spark):
    (key,) = keys("base62", 42, 1)
    texts = [f"key_{key}", f"https://files.example/my-team/{key}", f"({key}==)"]
    spans_per_doc = collect_secret_spans(documents(spark, enumerate(texts)))
    secrets = [
        text[start:end] for text, ((_, start, end),) in zip(texts, spans_per_doc)
    ]
    assert secrets == [f"key_{key}", f"team/{key}", f"{key}=="]


def test_ambiguous_candidates_raise_threshold_only_for_similar_lengths(spark):
    short_keys = keys("base62", 20, 60)
    long_keys = keys("base62", 64, 60)
    words = " ".join(
        generate_text(12, seed).replace(" ", "")[:21] for seed in range(5000)
    )

    def count_detections(*extra_texts):
        spans_per_doc = collect_secret_spans(
            documents(
                spark,
                enumerate([" ".join(short_keys), " ".join(long_keys), *extra_texts]),
            )
        )
        return [len(spans) for spans in spans_per_doc]

    baseline_counts = count_detections()
    counts_with_words = count_detections(words)
    assert baseline_counts[0] > 40 > counts_with_words[0]
    assert baseline_counts[1] == counts_with_words[1] == 60
    assert counts_with_words[2] == 0


def test_query_counts_and_hashes_pattern_spans(spark, no_docs, tmp_path):
    (hex_key,), (base62_key,) = keys("base16", 40, 1), keys("base62", 48, 1)
    docs = documents(spark, [(1, f'token = "{hex_key}" {base62_key}'), (2, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pattern_spans = "assign:0:49,hex:9:49"
    assert collect_sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},random:51:99",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]
    assert collect_secret_spans(no_docs) == []
