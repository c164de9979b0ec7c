"""Test that token ids round-trip through packing and the linear program's plan is near-optimal."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows
from wardline.llm.cutting_stock import plan_patterns, solve_relaxation
from wardline.llm.packing import assemble_sequences, pack_documents, pack_pieces
from wardline.llm.tokenizing import Encoder, token_pieces


@cache
def encoders(path: str):
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(Path(path).read_text("utf-8"))
    return encoder, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def min_sequence_count(demand: dict[int, int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...]) -> int:
        candidates = product(*(range(n + 1) for n in remaining))
        feasible = [
            counts
            for counts in candidates
            if 0 < np.dot(counts, list(demand)) <= capacity
        ]
        return min(
            (1 + solve(tuple(np.subtract(remaining, counts))) for counts in feasible),
            default=0,
        )

    return solve(tuple(demand.values()))


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "  ", "\n", "'s", "<|endoftext|>", "\x1c\x85"])
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer_file, parts):
    encoder, reference_encode = encoders(tokenizer_file)
    texts = ["".join(parts), *parts, " ".join(parts)]
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(reference_encode, texts))


def test_token_boundaries_match_reference_across_unicode(tokenizer_file):
    encoder, reference_encode = encoders(tokenizer_file)
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(
        " " * (1 + (code_point < 0x3100)) + f"{chr(code_point)}'s"
        for code_point in code_points
    )
    assert encoder.encode([text.encode()])[0].tolist() == reference_encode(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_text_ids_match_reference_for_each_tokenizer(tokenizer_file, name):
    encoder, reference_encode = encoders(str(Path(tokenizer_file).with_name(name)))
    for text in (
        generate_text(15_000, 1).replace("a ", "a \n  "),
        "ab" * 40_000,
        " " * 80_000 + "x",
    ):
        assert encoder.encode([text.encode()])[0].tolist() == reference_encode(text)


def test_column_generation_beats_first_fit_decreasing():
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    relaxation = solve_relaxation(demand, 100)
    assert sum(relaxation.uses.values()) == pytest.approx(900, abs=0.01)
    assert plan_patterns(demand, 100) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@pytest.mark.parametrize("seed", range(12))
def test_small_plans_are_within_one_sequence_of_optimal(seed):
    rng = random.Random(seed)
    demand = {length: rng.randint(1, 3) for length in rng.sample(range(1, 21), 4)}
    optimum = min_sequence_count(demand, 20)
    plan = plan_patterns(demand, 20)
    assert (
        solve_relaxation(demand, 20).lower_bound - 1e-6
        <= optimum
        <= plan.total()
        <= optimum + 1
    )


def test_large_plan_meets_demand_exactly_and_is_near_lower_bound():
    lengths = np.random.default_rng(1).normal(100, 20, 50_000).astype(int).clip(1, 256)
    demand = {length: n * 10**7 + 3 for length, n in Counter(lengths.tolist()).items()}
    plan = plan_patterns(demand, 256)
    packed_counts = Counter()
    for pattern, n_sequences in plan.items():
        assert sum(pattern) <= 256
        packed_counts.update(
            {length: n * n_sequences for length, n in Counter(pattern).items()}
        )
    assert packed_counts == demand
    assert plan.total() <= 1.0001 * solve_relaxation(demand, 256).lower_bound


def test_sequences_unpack_to_original_token_ids(spark, tokenizer_file, large_scale):
    rows = [
        *edge_case_rows(),
        *[(100 + n, generate_text(n % 70, n)) for n in range(400)],
    ]
    pieces = token_pieces(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file, 64
    )
    packed = pack_pieces(
        pieces.withColumns({"rank": pieces.start, "offset": pieces.start}), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 64).collect()
    }
    unpacked = Counter()
    token_counts = defaultdict(int)
    for piece in packed.orderBy("offset").collect():
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        unpacked[piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()] += 1
    encoded = [
        (row[0], [*encoders(tokenizer_file)[1](row[1] or ""), 0]) for row in rows
    ]
    assert unpacked == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert sorted(sequences) == [*range(len(sequences))]
    assert {len(row.ids) for row in sequences.values()} == {4 * 64}
    assert sum(token_counts.values()) >= 0.995 * 64 * len(sequences)


def test_pack_documents_matches_packing_pretokenized_pieces(odd_docs, tokenizer_file):
    expected = pack_pieces(token_pieces(odd_docs, tokenizer_file, 64), 64)
    actual = pack_documents(odd_docs, tokenizer_file, 64)
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_empty_input_returns_no_sequences(no_docs, tokenizer_file):
    assert assemble_sequences(
        pack_pieces(token_pieces(no_docs, tokenizer_file, 1024))
    ).isEmpty()
