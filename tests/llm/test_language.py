"""Test language identification against a reference implementation and on held-out documents."""

import zlib
from collections import Counter

import pytest

from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support.results import collect_sorted_rows
from wardline.llm import language, queries
from wardline.llm.documents import read_documents

SYLLABLES = {
    "en": "th er on an re he in ed",
    "fr": "é eau oi que è ment",
    "ru": "ст но ен ов ра",
}
TRAINING_ROWS = [
    (n, generate_text(200, n, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 3)
]


def rank_ngrams(texts: list[str], size: int) -> dict[str, int]:
    counts = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(word) + 3 - n)
            )
    del counts[" "]
    ordered = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ordered[:size])}


def nearest(
    text: str | None, profile_size: int, doc_profile_size: int
) -> tuple[str, float]:
    doc_ranks = rank_ngrams([text or ""], doc_profile_size)
    if not doc_ranks:
        return "und", 0
    distances = {}
    for lang in sorted(SYLLABLES):
        lang_ranks = rank_ngrams(
            [text for _, text, label in TRAINING_ROWS if label == lang], profile_size
        )
        distances[lang] = sum(
            abs(lang_ranks[g] - doc_ranks[g]) if g in lang_ranks else profile_size
            for g in doc_ranks
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, 1 - distances[best_lang] / profile_size / len(doc_ranks)


def predict_languages(docs, profiles, *args):
    predictions = docs.select(language.identify_language("text", profiles, *args))
    return [prediction[:2] for (prediction,) in predictions.collect()]


def test_predictions_match_reference_out_of_place_distance(spark):
    profiles = language.train_profiles(documents(spark, TRAINING_ROWS), size=80)
    rows = [
        *edge_case_rows(),
        (7, generate_text(9, 7, SYLLABLES["ru"]).upper()),
        (8, "Oiment!"),
        (9, "ββ"),
    ]
    expected = [nearest(text, 80, 40) for _, text, *_ in rows]
    actual = predict_languages(documents(spark, rows), profiles, 40)
    assert actual == [(lang, pytest.approx(score)) for lang, score in expected]
    assert [lang for lang, _ in actual[-3:]] == ["ru", "fr", "en"]


def test_long_text_is_not_truncated(spark):
    profiles = language.train_profiles(documents(spark, TRAINING_ROWS))
    text = (
        generate_text(40_000, 1, SYLLABLES["en"])
        + " "
        + generate_text(400_000, 2, SYLLABLES["fr"])
    )
    assert predict_languages(documents(spark, [(1, text)]), profiles, 50)[0][0] == "fr"


def test_drops_texts_with_no_letters_or_unknown_script(spark, odd_docs):
    profiles = language.train_profiles(odd_docs)
    filtered = language.filter_by_language(odd_docs, profiles)
    assert filtered.columns == odd_docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "lang") == [
        (doc_id, "en") for doc_id in (None, -(2**63), 5, 5, 5, 2**63 - 1)
    ]
    assert language.filter_by_language(
        documents(spark, [(1, "αβγ δεζ")]), profiles
    ).isEmpty()


def test_empty_profiles_keep_texts_with_letters_as_undetermined(spark, no_docs):
    profiles = language.train_profiles(no_docs)
    assert language.filter_by_language(no_docs, profiles).isEmpty()
    filtered = language.filter_by_language(
        documents(spark, [(1, "word"), (2, "12")]), profiles
    )
    assert collect_sorted_rows(filtered, "doc_id", "lang") == [(1, "und")]


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.train_profiles(documents(spark, TRAINING_ROWS), max_languages=2)


def test_accuracy_on_held_out_documents(spark, council):
    docs = read_documents(spark, council).select("doc_id", "lang")
    rows = queries.language_id(spark, council).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
