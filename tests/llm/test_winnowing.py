"""Tests for winnowing against brute-force window minima, and for its match guarantee."""

import pytest

from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.results import evaluate_expression
from wardline.llm import queries
from wardline.llm.documents import read_documents
from wardline.llm.winnowing import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    format_fingerprint,
    jaccard_similarity,
    shared_positions,
    winnow,
)


def collect_fingerprints(
    docs_df, kgram_size: int, window_size: int
) -> list[list[tuple[int, int]]]:
    rows = docs_df.select(winnow("text", kgram_size, window_size)).collect()
    return [
        list(zip(fingerprint.positions, fingerprint.hashes)) for (fingerprint,) in rows
    ]


def test_selects_rightmost_minimum_hash_per_window(spark):
    texts = [
        "a" * 40,
        "ab" * 30,
        "abc",
        "abcdefg",
        *(row[1] for row in edge_case_rows()),
    ]
    docs_df = documents(spark, enumerate(texts))
    for text, all_hashes, selected in zip(
        texts, collect_fingerprints(docs_df, 5, 1), collect_fingerprints(docs_df, 5, 7)
    ):
        assert [pos for pos, _ in all_hashes] == [
            *range(max(len(text) - 4, 1) if text else 0)
        ]
        kgrams = {(text[pos : pos + 5], hash_value) for pos, hash_value in all_hashes}
        assert (
            len(kgrams)
            == len(dict(kgrams))
            == len({hash_value for _, hash_value in kgrams})
        )
        windows = [
            all_hashes[pos : pos + 7]
            for pos in range(max(len(all_hashes) - 6, 1))
            if all_hashes
        ]
        assert selected == sorted(
            {min(window, key=lambda h: (h[1], -h[0])) for window in windows}
        )


def test_always_locates_shared_passage_of_guaranteed_length(spark):
    length = KGRAM_SIZE + WINDOW_SIZE - 1
    passages = [generate_text(30, seed)[:length] for seed in range(100)]
    pairs = [
        ("A" * 100 + passage + "B" * 100, "C" * 77 + passage + "D")
        for passage in passages
    ]
    matches = evaluate_expression(
        spark, shared_positions(winnow("a"), winnow("b")), "a string, b string", pairs
    )
    assert all(matches)
    assert all(
        100 <= pos <= 100 + length - KGRAM_SIZE
        for positions in matches
        for pos in positions
    )


def test_jaccard_similarity_approximates_text_overlap(spark):
    a, b, c = (generate_text(3000, seed) for seed in range(3))
    pairs = [(a, a), (a + b, a + c), (a, b), (None, ""), ("", "x"), ("ab", "ba")]
    actual = evaluate_expression(
        spark, jaccard_similarity(winnow("a"), winnow("b")), "a string, b string", pairs
    )
    assert actual == pytest.approx([1, 1 / 3, 0, 1, 0, 0], abs=0.02)


def test_formatted_fingerprint_depends_only_on_text(odd_docs, no_docs):
    fingerprint_col = format_fingerprint(winnow("text"))
    pairs = {
        (text or "", fingerprint)
        for text, fingerprint in odd_docs.select("text", fingerprint_col).collect()
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert no_docs.select(fingerprint_col).collect() == []


def test_fingerprint_density_is_about_two_hashes_per_window(spark, small_council):
    fingerprints_df = queries.fingerprints(spark, small_council)
    docs_df = read_documents(spark, small_council).join(fingerprints_df, "doc_id")
    (density,) = docs_df.selectExpr("sum(size(hashes)) / sum(n_chars)").first()
    assert density == pytest.approx(2 / (WINDOW_SIZE + 1), rel=0.15)
