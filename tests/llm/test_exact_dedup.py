"""Test exact deduplication against a reference implementation that groups by text."""

from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns
from tests.support.results import collect_sorted_rows
from wardline.llm import queries, queries_sql
from wardline.llm.exact_dedup import find_exact_duplicates, remove_whitespace


def expected_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        content = b"".join((text or "").encode().split())
        groups[content].append((-len(text or ""), doc_id is None, doc_id))
    return [
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            sha256(content).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


@pytest.mark.parametrize("hash_bytes", [16, 1], ids=["whole hash", "colliding hash"])
def test_groups_are_exact_despite_hash_collisions(spark, large_scale, hash_bytes):
    whitespace_variants = [
        (100 + n, f"copy{' ' * (n % 3)}{n % 200}") for n in range(500)
    ]
    hot_key_rows = [(1000 + n, "the same\ttext") for n in range(300)]
    rows = [
        *edge_case_rows(),
        *whitespace_variants,
        *hot_key_rows,
        (None, "thesametext"),
        (9, "thesame\N{NO-BREAK SPACE}text"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = find_exact_duplicates(
        docs, remove_whitespace("text"), F.length("text"), hash_bytes
    )
    assert sorted(collect_sorted_rows(actual), key=str) == sorted(
        expected_duplicate_groups(rows), key=str
    )


def test_defaults_match_identical_text_and_keep_smallest_id(spark):
    docs = documents(spark, [(3, "a b"), (2, "a b"), (1, "ab"), (None, "a b")])
    keep_ids = collect_sorted_rows(find_exact_duplicates(docs), "doc_id", "keep_id")
    assert keep_ids == [(None, 2), (1, 1), (2, 2), (3, 2)]


def test_empty_input_returns_no_groups(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, council):
    connection = duckdb.connect()
    connection.read_parquet(f"{council}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.EXACT_DUPLICATES).fetchall()
    assert collect_sorted_rows(queries.exact_dedup(spark, council)) == sorted(expected)
