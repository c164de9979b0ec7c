"""Test line deduplication on examples and against a reference template tree."""

import math
import random
import re
from collections import Counter, defaultdict

from tests.llm.corpora import documents, generate_text
from tests.support.results import collect_sorted_rows
from wardline.llm.line_dedup import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_lines,
)

NAMES = "Ash Birch Cedar Elm Fir Hazel".split()


def clean_texts(docs) -> dict[int, str]:
    return dict(
        collect_sorted_rows(drop_recurring_lines(docs), "row.doc_id", "row.text")
    )


def expected_recurring_lines(texts: list[str], rules: TemplateRules) -> list[tuple]:
    leaves = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            masked = [
                "<*>" if re.search("[0-9@]|://", token) else token
                for token in line.split()
            ]
            tokens = masked if set(masked) != {"<*>"} else line.split()
            if tokens:
                path = (len(tokens), *masked[: rules.leading_tokens])
                leaves[path].append((doc_id, line_no, tuple(tokens)))
    lines_by_template = defaultdict(list)
    for lines in leaves.values():
        distinct_lines = {(texts[doc_id], tokens) for doc_id, _, tokens in lines}
        support = Counter(
            field for _, tokens in distinct_lines for field in enumerate(tokens)
        )
        for doc_id, line_no, tokens in lines:
            counts = [support[field] for field in enumerate(tokens)]
            min_support = sorted(counts, reverse=True)[
                math.ceil(rules.similarity * len(tokens)) - 1
            ]
            template = " ".join(
                t if n >= min_support else "<*>" for t, n in zip(tokens, counts)
            )
            lines_by_template[template].append((doc_id, line_no))
    return sorted(
        (*line, template, n_texts)
        for template, lines in lines_by_template.items()
        if (n_texts := len({texts[doc_id] for doc_id, _ in lines}))
        >= rules.min_documents
        for line in lines
    )


def test_templates_match_reference_tree(spark, large_scale):
    rng = random.Random(4)
    rules = TemplateRules(min_documents=4, similarity=0.7)

    def generate_line() -> str:
        tokens = rng.choices(
            ["a", "b", "c", "7", "x9"], [9, 3, 1, 1, 1], k=rng.randrange(8)
        )
        return rng.choice([" ", " \t", "\r"]).join(tokens)

    texts = ["\n".join(generate_line() for _ in range(4)) for _ in range(150)]
    texts += texts[:20]
    actual = find_recurring_lines(documents(spark, enumerate(texts)), rules)
    expected = expected_recurring_lines(texts, rules)
    assert (
        collect_sorted_rows(actual, "doc_id", "line_no", "template", "n_documents")
        == expected
    )
    assert any("<*>" in template for _, _, template, _ in expected)


def test_removes_templated_boilerplate_and_preserves_other_lines(spark):
    bodies = [
        f"It was {generate_text(40, n)}\n\n  {generate_text(40, n + 9)} \r\n{n} {n}"
        for n in range(6)
    ]
    rows = [
        (
            n,
            f"Posted by {name} on 2025-01-0{n} in the news\n{body}\nAll rights reserved.",
        )
        for n, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    docs = documents(spark, rows)
    assert set(collect_sorted_rows(find_recurring_lines(docs), "template")) == {
        ("Posted by <*> on <*> in the news",),
        ("All rights reserved.",),
    }
    result = collect_sorted_rows(
        drop_recurring_lines(docs), "row.text", "row.n_chars", "n_lines_dropped"
    )
    assert result == sorted((body, len(body), 2) for body in bodies)


def test_preserves_exact_duplicates_and_first_near_duplicate(spark):
    duplicate_text = f"{generate_text(30, 1)}\n{generate_text(30, 2)}"
    shared_line = generate_text(80, 3)
    duplicates = dict.fromkeys(range(10), duplicate_text) | {10: "Again.\n" * 9}
    near_duplicates = {20 + n: f"{shared_line}\n{name}" for n, name in enumerate(NAMES)}
    expected = duplicates | dict(enumerate(NAMES, start=20)) | {20: near_duplicates[20]}
    assert (
        clean_texts(documents(spark, (duplicates | near_duplicates).items()))
        == expected
    )


def test_preserves_edge_case_rows_and_columns(odd_docs, no_docs):
    result = drop_recurring_lines(odd_docs).select("row.*")
    assert result.columns == odd_docs.columns
    assert collect_sorted_rows(result) == collect_sorted_rows(odd_docs)
    assert clean_texts(no_docs) == {}


def test_cleans_duplicate_rows_and_rows_with_null_ids(spark):
    rows = [
        (doc_id, f"{generate_text(20, n)}\nMenu")
        for n, doc_id in enumerate([None, None, 1, 1, 2])
    ]
    result = drop_recurring_lines(documents(spark, rows * 2))
    assert sorted(collect_sorted_rows(result, "row.text")) == sorted(
        [(generate_text(20, n),) for n in range(5)] * 2
    )


def test_handles_many_lines_and_long_lines_without_truncation(spark):
    body = generate_text(100_000, 1).replace(" ", "\n")
    shared_prefix = generate_text(30_000, 2)
    rows = [(0, f"{body}\n{shared_prefix} end")]
    rows += [(n, f"{shared_prefix} {name}") for n, name in enumerate(NAMES, start=1)]
    non_empty = drop_recurring_lines(documents(spark, rows)).filter("row.text <> ''")
    assert collect_sorted_rows(non_empty, "row.doc_id", "row.text") == [(0, body)]
