"""Test the pipeline end to end on a synthetic corpus, edge-case rows and empty input."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows
from wardline.sources.scratch import as_parquet

FOOTER = "Page {} of the shared footer."


def test_each_stage_consumes_previous_stage_output(spark):
    bodies = {100 + n: generate_text(300, 100 + n) for n in range(30)}
    rows = [
        (n, f"{text}\n{FOOTER.format(n)}", "en", f"s{n % 3}")
        for n, text in bodies.items()
    ]
    rows += [
        (200, bodies[100].upper()),
        (201, FOOTER.format(9)),
        (202, "αβγ δεζ", None),
    ]
    rows += edge_case_rows()
    docs = input_docs = with_conflicting_columns(documents(spark, rows))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = results[name] = as_parquet(stage(spark, docs, ""), name)
    identified, cleaned, deduplicated, mixed = (
        collect_sorted_rows(results[name], "doc_id", "text")
        for name, _ in corpus_pipeline.STAGES[:4]
    )

    def get_dropped_ids(before, after):
        ids_before, ids_after = (
            Counter(row[0] for row in stage_rows) for stage_rows in (before, after)
        )
        return sorted((ids_before - ids_after).elements())

    assert get_dropped_ids(rows, identified) == [1, 2, 3, 4, 202]
    assert get_dropped_ids(identified, cleaned) == [201] and bodies.items() <= set(
        cleaned
    )
    assert get_dropped_ids(cleaned, deduplicated) == [5, 200]
    assert all(mixed.count(row) == 2 for row in bodies.items())
    n_words = [
        sum(len(text.encode().split()) for _, text in stage_rows)
        for stage_rows in (deduplicated, mixed)
    ]
    assert abs(n_words[1] - 1.5 * n_words[0]) <= 1
    assert collect_sorted_rows(docs.filter("start = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


def test_packs_documents_with_invalid_utf8(spark, tmp_path):
    # Simulate corruption by injecting bytes that are invalid in UTF-8.
    corrupted = F.concat("text", F.lit(b" \xff\xc3 ").cast("string"), "text")
    docs = documents(spark, [(n, generate_text(200, n)) for n in range(3)]).withColumn(
        "text", corrupted
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(collect_sorted_rows(packed, "doc_id")) == {(0,), (1,), (2,)}


def test_empty_input_returns_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
