"""Test that mixtures meet their targets exactly and that block contents match reported usage."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import documents
from tests.support.results import collect_sorted_rows
from wardline.llm import queries
from wardline.llm.mix_schedule import Schedule, permute_indices
from wardline.llm.mixing import capped_targets, mix_sources

SOURCES = ["hot"] * 6 + ["Rare", "é", None]
ROWS = [
    (
        n,
        "  ".join(f"{n}:{word}" for word in range(n % 23)),
        "en",
        SOURCES[n % len(SOURCES)],
    )
    for n in range(120)
]


def build_mixture(docs):
    weights = {"Rare": 5, "hot": 2, "é": 1, None: 1}

    def get_weights(sources):
        assert sources == list(weights)
        return list(weights.values())

    return mix_sources(docs, get_weights, budget=0.9, block_words=8, shard_blocks=10)


def test_capped_targets_redistributes_excess():
    assert capped_targets([10, 30, 200, 0], [3, 2, 1, 1], Fraction(180), 2) == [
        20,
        60,
        100,
        0,
    ]
    assert capped_targets([10, 10, 10], [1, 3, 0], Fraction(10), 2) == [2.5, 7.5, 0]
    assert capped_targets([10], [1], Fraction(50), 2) == [20]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_different_keys_produce_different_permutations(size):
    index = np.arange(size)
    sizes = np.full(size, size)
    permutations = [
        permute_indices(index, sizes, np.full(size, key, np.uint64)).tolist()
        for key in (7, 2**40)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == index.tolist()
    assert size < 64 or index.tolist() != permutations[0] != permutations[1]


def test_shards_have_multinomial_variance_and_exact_totals(spark):
    schedule = Schedule(
        np.array([30_005, 0, 90_000]), np.array([50_003, 0, 30_000]), 2, 50, seed=1
    )
    slots = schedule.slots(spark, 5).toPandas()
    assert slots.groupby("source_no").n_words.sum().to_dict() == {0: 50_003, 2: 30_000}
    assert not slots.duplicated(["shard", "slot"]).any()
    assert not slots.duplicated(["source_no", "epoch", "block"]).any()
    draws_per_shard = (slots.source_no == 0).groupby(slots.shard).sum()[:-1]
    assert draws_per_shard.var() == pytest.approx(50 * 5 / 8 * 3 / 8, rel=0.2)


def test_blocks_documents_and_usage_are_consistent(spark, large_scale):
    mixture = build_mixture(documents(spark, ROWS))
    usage = mixture.usage().toPandas()
    blocks = mixture.blocks().collect()
    for _, source in usage.groupby("source", dropna=False):
        assert source.taken.sum() == round(source.target.iloc[0])
        assert source["size"].sum() == source.source_size.iloc[0]
    assert (usage.taken <= 2 * usage["size"]).all()
    assert (usage.taken == 2 * usage["size"])[usage.source == "Rare"].all()

    words = [
        [word for passage in block.passages for word in passage.text.split()]
        for block in blocks
    ]
    assert sum(len(block) != 8 for block in words) <= 2 * len(set(SOURCES))
    word_counts = Counter(word for block in words for word in block)
    texts = collect_sorted_rows(mixture.documents(), "text", "n_chars")
    assert Counter(word for text, _ in texts for word in text.split()) == word_counts
    assert all(len(text) == n_chars for text, n_chars in texts)
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == +Counter(dict(zip(usage.doc_id, usage.taken)))


def test_slots_are_not_broadcast(spark, capsys):
    build_mixture(documents(spark, ROWS)).spans.explain()
    assert re.search(r"SortMergeJoin \[source_no#\w+, block", capsys.readouterr().out)


def test_usage_is_independent_of_row_order_and_partitioning(spark):
    coalesced = documents(spark, ROWS).coalesce(1)
    repartitioned = documents(spark, ROWS[::-1]).repartition(5)
    assert collect_sorted_rows(build_mixture(coalesced).usage()) == collect_sorted_rows(
        build_mixture(repartitioned).usage()
    )


def test_counts_edge_case_rows_and_preserves_columns(odd_docs, no_docs):
    mixture = mix_sources(odd_docs, lambda sources: [1] * len(sources), budget=2)
    sizes = [0, 0, 0, 3, 3, 20, 30, 40, 40, 60_000]
    assert collect_sorted_rows(mixture.usage(), "size", "taken") == [
        (size, 2 * size) for size in sizes
    ]
    non_blank_docs = odd_docs.where("doc_id IS NULL OR doc_id NOT IN (1, 2, 3)")
    assert collect_sorted_rows(mixture.documents()) == collect_sorted_rows(
        non_blank_docs.union(non_blank_docs)
    )
    empty_mixture = queries.training_mixture(no_docs)
    assert empty_mixture.usage().isEmpty() and empty_mixture.documents().isEmpty()
