"""Language identification using rank-order n-gram profiles.

A profile ranks a text's most frequent character n-grams. Each document is assigned the language
whose profile is nearest to its own by out-of-place distance (Cavnar and Trenkle,
"N-gram-based text categorization", 1994). N-grams are one to three characters long and come from
lowercased words padded with a space on each side. Any non-letter is a word boundary.

Training counts the n-grams of labelled texts within each task, sums the counts in one small shuffle
and collects only the profiles to the driver. Inference needs no shuffle.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.documents import ROW, iter_strings, limit_arrow_batch_size

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 1000
MIN_SCORE = 0.3

# Each n-gram is packed into one integer as three code points, with the first in the highest bits.
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SPACE_CODE_POINT = ord(" ")
_CHUNK_CHARS = 1 << 18
_PREDICTION_SCHEMA = "lang string, score double, n_grams int"

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranked n-grams for all languages, stored as parallel arrays sorted by ``grams``."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, defined as
        1 - distance / max distance. An n-gram missing from a language has a penalty of ``size``.
        """
        if not len(profile) or not self.languages:
            return UNDETERMINED, 0.0
        sort_order = np.argsort(profile)
        starts = np.searchsorted(self.grams, profile[sort_order], "left")
        n_matches = np.searchsorted(self.grams, profile[sort_order], "right") - starts
        match_indices = np.repeat(
            starts - np.cumsum(n_matches) + n_matches, n_matches
        ) + np.arange(n_matches.sum())
        rank_distances = np.abs(
            self.ranks[match_indices] - np.repeat(sort_order, n_matches)
        )
        similarities = np.bincount(
            self.language_numbers[match_indices],
            np.maximum(self.size - rank_distances, 0),
            len(self.languages),
        )
        best = similarities.argmax()
        return self.languages[best], float(similarities[best]) / (
            self.size * len(profile)
        )


def train_profiles(
    docs: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang`` from the full ``text``.

    Rows with a null lang or no letters are ignored, duplicate rows are counted each time, and
    frequency ties are broken by code point. Invalid bytes act as word boundaries. Empty input
    produces no languages. Raises ``ValueError`` if there are more than ``max_languages``, which
    bounds the data collected to the driver.
    """
    limit_arrow_batch_size()
    label = F.make_valid_utf8("lang").alias("lang")
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(label, "text")
    counts_df = labelled_df.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= size)
    )
    table = ranked_df.limit(max_languages * size + 1).toArrow().sort_by("gram")
    languages, language_indices = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    ngrams = table["gram"].to_numpy()
    ranks = table["place"].to_numpy()
    return LanguageProfiles(tuple(languages), size, ngrams, language_indices, ranks - 1)


def identify_language(
    text: Column | str, profiles: LanguageProfiles, size: int = DOCUMENT_PROFILE_SIZE
) -> Column:
    """Return a struct of the predicted ``lang``, its 0-1 ``score`` and the ``n_grams`` compared.

    Text that is null or has no letters gets "und" with score 0, as does all text if ``profiles``
    has no languages. Ties are broken by language name. Long texts are processed in full, in
    chunks, so the memory used for counting doesn't grow with their length.
    """
    limit_arrow_batch_size()

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        letter_table = _build_letter_table()
        predictions = []
        for doc_text in iter_strings(texts):
            ngrams, counts = _count_ngrams(doc_text, letter_table)
            profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
            predictions.append((*profiles.nearest(profile), len(profile)))
        fields = {"lang": pa.string(), "score": pa.float64(), "n_grams": pa.int32()}
        return pa.array(predictions, pa.struct(fields))

    # Mark the UDF nondeterministic so a filter on its result doesn't evaluate it twice.
    return predict_language.asNondeterministic()(text)


def filter_by_language(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents that match a trained language and set ``lang`` to the prediction.

    Documents with no letters or a score below ``min_score`` are dropped. If ``profiles`` has no
    languages, nothing can be scored, so all documents with letters are kept as "und". Other
    columns and duplicate rows are preserved.
    """
    predictions_df = docs.select(
        F.struct("*").alias(ROW), identify_language("text", profiles).alias("is")
    )
    meets_threshold = F.col("is.score") >= (min_score if profiles.languages else 0)
    filtered_df = predictions_df.filter(meets_threshold & (F.col("is.n_grams") > 0))
    return filtered_df.select(
        F.col(ROW).withField("lang", F.col("is.lang")).alias(ROW)
    ).select(f"{ROW}.*")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in batches:
        indices_by_language = defaultdict(list)
        for i, language in enumerate(batch["lang"].to_pylist()):
            indices_by_language[language].append(i)
        for language, indices in indices_by_language.items():
            chunks = _concat_short_texts(iter_strings(batch["text"].take(indices)))
            ngrams, counts = _merge_counts(
                [_count_ngrams(chunk, letter_table) for chunk in chunks]
            )
            labels = pa.repeat(pa.scalar(language, pa.string()), len(ngrams))
            yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})


def _concat_short_texts(texts: Iterable[str]) -> Iterator[str]:
    """Join short texts into space-separated chunks. This adds no n-grams, as none spans words."""
    buffer, n_chars = [], 0
    for text in texts:
        buffer.append(text)
        n_chars += len(text)
        if n_chars >= _CHUNK_CHARS // 2:
            yield " ".join(buffer)
            buffer, n_chars = [], 0
    yield " ".join(buffer)


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to themselves and non-letters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, _SPACE_CODE_POINT
    ).astype(np.int64)


def _count_ngrams(text: str, letter_table: np.ndarray) -> NgramCounts:
    """Return a text's distinct n-grams in ascending order, with their counts."""
    padded, partial_counts = f" {text.lower()}  ", []
    for start in range(0, len(padded) - 2, _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + 2]
        code_points = letter_table[np.frombuffer(chunk.encode("utf-32-le"), np.uint32)]
        windows = (
            code_points[:-2] << 2 * _CODE_POINT_BITS
            | code_points[1:-1] << _CODE_POINT_BITS
            | code_points[2:]
        )
        partial_counts = [
            _merge_counts(
                [
                    *partial_counts,
                    *_prefix_ngrams(*np.unique(windows, return_counts=True)),
                ]
            )
        ]
    return partial_counts[0]


def _prefix_ngrams(windows: np.ndarray, counts: np.ndarray) -> list[NgramCounts]:
    """Return the prefix n-grams of each three-character window that lie within one padded word."""
    starts_with_letter = windows >> 2 * _CODE_POINT_BITS != _SPACE_CODE_POINT
    letter_in_middle = (
        windows >> _CODE_POINT_BITS & _CODE_POINT_MASK != _SPACE_CODE_POINT
    )
    valid_masks = [
        letter_in_middle,
        starts_with_letter | letter_in_middle,
        starts_with_letter,
    ]
    return [
        (
            windows[mask]
            >> n_dropped * _CODE_POINT_BITS
            << n_dropped * _CODE_POINT_BITS,
            counts[mask],
        )
        for n_dropped, mask in enumerate(valid_masks)
    ]


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    sort_order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[sort_order]
    group_starts = np.flatnonzero(np.diff(ngrams, prepend=-1))
    return ngrams[group_starts], np.add.reduceat(counts[sort_order], group_starts)
