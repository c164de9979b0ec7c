"""Tests for fuzzy matching, clustering and name extraction. All names and notes are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.support import brute_force
from tests.support.people import person
from tests.support.results import collect_sorted_rows
from tests.support.tables import write_tables
from wardline.operators.components import connected_components
from wardline.operators.spelling import (
    generate_candidate_pairs,
    get_distinct_spellings,
    find_nearest_spellings,
)
from wardline.queries.quality import notes_named_people
from wardline.sources.tables import read_table, create_small_dataframe


def add_typos(name: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index] + rng.choice(["", "a", "é"]) + name[index + rng.randrange(2) :]
        )
    return name or "a"


@pytest.mark.parametrize("crowded_block", [0, 10_000])
@pytest.mark.parametrize(
    "lengths",
    [[1, 2, 3, 4, 5, 6, 8, *range(37, 55), 90] * 2, [5, 6, 7] * 60],
    ids=["short and long names", "many similar names"],
)
def test_nearest_spellings_match_brute_force(spark, lengths, crowded_block):
    rng = random.Random(2)
    reference_names = [
        (name_id % 2, "".join(rng.choices("ab😀", k=length)), name_id)
        for name_id, length in enumerate(rng.sample(lengths, len(lengths)))
    ]
    query_names = {
        (block, add_typos(name, rng))
        for block, name, _ in reference_names
        for _ in range(4)
    }
    expected = []
    for block, name in query_names:
        distance, known_id = min(
            (brute_force.edit_distance(name, ref_name), ref_id)
            for ref_block, ref_name, ref_id in reference_names
            if ref_block == block
        )
        if distance <= 2:
            expected.append((block, name, known_id, distance))
    matches_df = find_nearest_spellings(
        create_small_dataframe(
            spark,
            [*query_names, *query_names, (None, "a"), (0, None)],
            "block int, name string",
        ),
        create_small_dataframe(
            spark,
            [*reference_names, (None, "a", 99)],
            "block int, name string, known_id bigint",
        ),
        ["block"],
        crowded_block,
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)


@pytest.mark.parametrize(
    "ending", ["{:06d}", "{0:03x}-{0:012b}"], ids=["dense", "sparse"]
)
def test_candidate_pairs_scale_roughly_linearly_for_long_names(spark, ending):
    def count_candidates(n_names):
        names = ["long shared start " * 4 + ending.format(n) for n in range(n_names)]
        reference_names = [(0, name, n) for n, name in enumerate(names)]
        query_names = [(0, name[:-1] + "?" + name[-1]) for name in names]
        spellings = get_distinct_spellings(
            create_small_dataframe(spark, query_names, "block int, name string"),
            create_small_dataframe(
                spark, reference_names, "block int, name string, known_id bigint"
            ),
            ["block"],
        )
        return generate_candidate_pairs(spellings, ["block"]).count()

    assert (
        4000
        <= count_candidates(4000)
        <= 2.6 * count_candidates(2000)
        <= 2.6 * 2000 * 30
    )


@pytest.mark.parametrize("edges_per_merge", [150, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, many_tasks, edges_per_merge
):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(-1, -node) for node in range(2, 400)]
    random_edges = [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(250)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (2**62, 2**62)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), edges_per_merge
    )
    members = defaultdict(set)
    for node, component in components_df.collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == brute_force.components(edges)


def test_extracts_third_party_names_but_not_resident_or_capitalised_words(
    spark, tmp_path
):
    expected = {
        "Seen by social worker Quill Varnsey today.": (["Quill Varnsey"], "role"),
        "Dr. Varnsey called.\nMrs Otterby too.": (["Otterby", "Varnsey"], "role"),
        "Ring Tova de Lisle on Monday.": (["Tova de Lisle"], "full_name"),
        "Lives next to Quill O'Brannock.": (["Quill O'Brannock"], "full_name"),
        "Tova Varnsey's dog barks.": (["Tova Varnsey"], "full_name"),
        "Copy to quill.varnsey@care.example.": (["quill.varnsey"], "email"),
        "Shops with Tova. " + "Nothing new. " * 500: (["Tova"], "first_name"),
        "Nothing new. " * 500
        + "Met Zoë Ann Ashdown": (["Zoë Ann Ashdown"], "full_name"),
        "Seen with Quill Varnsey.\tRing Orla Penhale today": (
            ["Orla Penhale", "Quill Varnsey"],
            "contact",
        ),
        "Keys are held by Quill Varnsey on 07700 900123.": (
            ["Quill Varnsey"],
            "contact",
        ),
        "Will call back. Visit on Monday at Town Hall.": None,
        "Spoke to Edda. Mrs Ashdown and EDDA ASHDOWN are the resident.": None,
        "The warden agreed; write to duty@care.example or edda.ashdown@home.example.": None,
        "Caller is Unknown.": None,
        " " * 300_000 + "\n" * 300_000: None,
        "": None,
        None: None,
    }
    notes = [
        {"person_id": person_id, "case_notes": note}
        for person_id, note in enumerate(expected)
    ]
    residents = [
        person(row["person_id"], first_name=" edda ", surname="Ashdown")
        for row in notes
    ]
    residents += [
        person(
            100,
            first_name="Tova",
            second_name="Will",
            third_name="Zoë",
            surname="de Lisle",
        ),
        person(101, first_name="Unknown", surname="O'Brannock"),
    ]
    notes.append({"person_id": 101, "case_notes": "Visit today, Tova was well."})
    result_df = notes_named_people(
        spark, write_tables(tmp_path, casenotes=notes, person=residents)
    )
    assert {
        row.person_id: (row.names, row.evidence) for row in result_df.collect()
    } == {
        person_id: names for person_id, names in enumerate(expected.values()) if names
    }


def test_detects_non_resident_names_in_small_council(spark, council):
    notes_df = read_table(spark, council, "casenotes")
    notes_with_names_df = notes_df.filter(
        notes_df.case_notes.rlike(r"(Seen with|Ring) \p{Lu}\p{L}+ \p{Lu}")
    )
    assert not notes_with_names_df.isEmpty()
    assert (
        collect_sorted_rows(
            notes_with_names_df.join(
                notes_named_people(spark, council), "person_id", "anti"
            )
        )
        == []
    )
