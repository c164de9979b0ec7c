"""Secret detection in text, using known patterns and statistical randomness tests.

Every token of 20 or more key characters is scored by the tests in ``randomness``. The
Benjamini-Hochberg procedure (1995) then selects the significant p-values across the whole corpus,
separately for each token length band. This keeps many weak, short candidates from tightening the
threshold for long ones, and long keys from loosening it for short words.

Implemented entirely in Spark SQL. The texts are read once; only p-value counts are shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.documents import let, null_to_empty
from wardline.llm.randomness import run_randomness_tests
from wardline.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex whose group 1 captures a secret of at least ``min_length`` characters."""

    kind: str
    regex: str
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", r"([0-9a-f]{24,})"),
)
# Strings that mix base64 and base64url symbols, such as paths, are split into single-alphabet runs.
CANDIDATE_PATTERN = SecretPattern(
    "random",
    r"(?=[\w+/-]{20})((?:[\w-]{20,}+(?![+/])|[A-Za-z0-9+/]{20,}|[\w-]{20,})={0,2})",
)
FALSE_DISCOVERY_RATE = 0.05

_KINDS = [pattern.kind for pattern in (*PATTERNS, CANDIDATE_PATTERN)]
# Round p-values up to log-scale buckets, 20 per decade, to keep the table of counts small.
_STEPS_PER_DECADE = 20
_MIN_P_VALUE = 1e-30


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (kind, start, end) of the secrets in each full ``text``.

    Offsets are zero-based code points with exclusive ends. Spans are sorted by start, then by kind
    in ``PATTERNS`` order. Each pattern's matches are leftmost and non-overlapping.
    A span covers the full match, so an assignment's span starts at its keyword.
    Significant candidates are added with kind "random" unless a pattern's span already covers them.

    Returns one row per input row, including duplicates and null ids. Null or empty text has no
    spans, other columns are ignored, and empty input returns no rows.
    """
    text = F.col("text")
    pattern_spans = F.concat(
        *[
            _map_matches(text, pattern, _make_span_builder(pattern))
            for pattern in PATTERNS
        ]
    )
    candidates = _map_matches(text, CANDIDATE_PATTERN, _score_candidate_span)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    scanned = materialize(
        texts.select("doc_id", pattern_spans.alias("known"), candidates.alias("tested"))
    )
    thresholds = _fdr_thresholds(
        scanned.select(F.inline("tested")), false_discovery_rate
    )
    discoveries = F.filter(
        "tested",
        lambda token: token["evidence"] >= F.try_element_at(thresholds, token["band"]),
    )
    spans = F.concat("known", F.transform(discoveries, lambda token: token["span"]))
    return scanned.select(
        "doc_id", let(_sort_spans(spans), _drop_covered_spans).alias("spans")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated "kind:start:end" entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _make_span_builder(pattern: SecretPattern) -> Callable[[Column, Column], Column]:
    return lambda match, end: F.struct(
        F.lit(pattern.kind).alias("kind"),
        (end - F.length(match)).alias("start"),
        end.alias("end"),
    )


def _score_candidate_span(token: Column, end: Column) -> Column:
    """Return a candidate's span, length band (two per doubling) and bucketed -log10 p-value."""
    p_value = let(
        F.rtrim(token, F.lit("=")),
        lambda unpadded: run_randomness_tests(unpadded)["p_value"],
    )
    clamped = F.greatest(p_value, F.lit(_MIN_P_VALUE))
    return F.struct(
        _make_span_builder(CANDIDATE_PATTERN)(token, end).alias("span"),
        F.floor(2 * F.log2(F.length(token))).alias("band"),
        F.floor(-_STEPS_PER_DECADE * F.log10(clamped)).alias("evidence"),
    )


def _map_matches(
    text: Column, pattern: SecretPattern, map_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``map_fn(match, end)`` to each match, summing gap and match lengths to get ``end``."""
    regex = F.lit(pattern.regex)

    def is_long_enough(secret: Column) -> Column:
        return F.length(secret) >= pattern.min_length

    def map_with_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda a, b: F.length(a) + F.length(b)
        )
        mapped = F.zip_with(
            F.regexp_extract_all(text, regex, 1),
            F.zip_with(matches, let(offset_deltas, _cumulative_sum), map_fn),
            lambda secret, match: F.when(is_long_enough(secret), match),
        )
        valid_matches = F.filter(mapped, lambda match: match.isNotNull())
        return F.when(F.size(matches) > 0, valid_matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, regex, 0), map_with_offsets)


def _cumulative_sum(values: Column) -> Column:
    return _prefix_scan(values, lambda a, b: a + b)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, in O(n log n) rather than O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(F.get(acc, i - stride), value), value),
        )

    steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(steps, values.cast("array<int>"), scan_step)


def _fdr_thresholds(candidates: DataFrame, fdr: float) -> Column:
    """Map each length band that has discoveries to its minimum significant ``evidence``."""
    band_window = Window.partitionBy("band")
    counts = candidates.groupBy("band", "evidence").count()
    rank_fraction = F.sum("count").over(
        band_window.orderBy(F.desc("evidence"))
    ) / F.sum("count").over(band_window)
    p_value = F.pow(F.lit(10.0), -F.col("evidence") / _STEPS_PER_DECADE)
    significant = counts.withColumn("passes", p_value <= fdr * rank_fraction).filter(
        "passes"
    )
    # Safe to collect: texts are shorter than 2^31 characters, so there are at most 62 bands.
    thresholds = significant.groupBy("band").agg(F.min("evidence")).collect()
    entries = [F.lit(value) for row in thresholds for value in row]
    return F.create_map(*entries).cast("map<bigint, bigint>")


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(_KINDS), span["kind"])
        return F.struct(
            span["start"].alias("start"), kind_rank.alias("place"), span.alias("span")
        )

    return F.transform(
        F.sort_array(F.transform(spans, with_sort_key)), lambda entry: entry["span"]
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop "random" spans contained in an earlier span. ``spans`` must be sorted."""

    def filter_uncovered(running_max_end: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != CANDIDATE_PATTERN.kind)
            | (span["end"] > F.coalesce(F.get(running_max_end, i - 1), F.lit(0))),
        )

    ends = F.transform(spans, lambda span: span["end"])
    return let(_prefix_scan(ends, F.greatest), filter_uncovered)
