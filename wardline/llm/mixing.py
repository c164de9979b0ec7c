"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. The schedule
assigns a block to each slot of each output shard, and a join on the block index maps slots to
document spans. Planning uses only word counts; text is moved once, when the mixture is written.
Offsets are range-partitioned running sums, so a skewed source is distributed across all tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.aggregates import integer_divide
from wardline.llm.documents import (
    DOCUMENT_KEY,
    ROW,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    let,
    deduplicate_by_key,
    null_to_empty,
    replace_text,
)
from wardline.llm.mix_schedule import Schedule
from wardline.operators.ordering import with_running_sums
from wardline.operators.skew import broadcast_if_small
from wardline.session import get_shuffle_partitions
from wardline.sources.scratch import materialize
from wardline.sources.tables import create_small_dataframe

BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
MAX_SOURCES = 100_000

WeightFunction = Callable[[list[str | None]], Sequence[float]]

_TEXT_KEY = [*DOCUMENT_KEY, "source_hash"]
_SOURCES_SCHEMA = "source_hash bigint, source string, source_size bigint, source_no bigint, target double"


@dataclass(frozen=True)
class Mixture:
    """A planned mixture. ``spans`` maps each slot to the document word ranges that fill it."""

    docs: DataFrame
    sized: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its sampled word count."""
        sampled_counts = self.spans.groupBy("row_id").agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.sized.join(sampled_counts, "row_id", "left").fillna({"taken": 0})
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with the input columns.

        A partially sampled document keeps only the sampled words, in their original order.
        """
        doc_spans = self.spans.groupBy("row_id", *_TEXT_KEY, "size", "epoch").agg(
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "spans"
            ),
        )
        text = F.col(f"{ROW}.text")
        partial_text = F.array_join(_extract_passages(text, F.col("spans")), "")
        sampled_text = F.when(F.col("taken") == F.col("size"), text).otherwise(
            partial_text
        )
        rows = self._with_rows(doc_spans).withColumn("text", sampled_text)
        updated_row = replace_text(F.col(ROW), F.col("text"), self.docs.columns)
        return rows.select(updated_row.alias(ROW)).select(f"{ROW}.*")

    def blocks(self) -> DataFrame:
        """Return the ``source`` and ``passages`` (doc_id, text) for each ``shard`` and ``slot``."""
        span = F.struct("shard", "slot", "offset", "first_word", "n_words")
        doc_spans = self.spans.groupBy("row_id", *_TEXT_KEY).agg(
            F.collect_list(span).alias("spans")
        )
        passages = _extract_passages(F.col(f"{ROW}.text"), F.col("spans"))
        spans_with_text = F.zip_with(
            "spans", passages, lambda span, text: span.withField("text", text)
        )
        rows = self._with_rows(doc_spans)
        exploded = rows.select(
            f"{ROW}.doc_id", f"{ROW}.source", F.inline(spans_with_text)
        )
        sorted_passages = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return exploded.groupBy("shard", "slot", "source").agg(
            F.transform(
                sorted_passages, lambda passage: passage.dropFields("offset")
            ).alias("passages")
        )

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        rows = self.docs.select(*_text_key(), F.struct("*").alias(ROW))
        return deduplicate_by_key(rows, _TEXT_KEY).join(doc_spans, _TEXT_KEY)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mixture:
    """Plan a weighted mixture of sources with ``budget`` times the word count of ``docs``.

    ``weight_fn`` receives the sources in code-point order, nulls last, and returns their weights.
    Each source meets its target to the nearest word, and no word is sampled more than
    ``max_epochs`` times. The same rows and seed give the same mixture, regardless of partitioning.

    Null is treated as its own source. Null or blank text has size 0 and is never sampled, and long
    text spans multiple blocks. Duplicate rows and rows with null IDs are ordinary documents; rows
    with the same ID, text and source all take their other columns from one of those rows. Empty
    input produces an empty mixture. More than ``MAX_SOURCES`` sources raises ``ValueError``, which
    bounds the data collected to the driver.
    """
    spark = docs.sparkSession
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    word_counts = materialize(
        docs.select("doc_id", "source", *_text_key(), size, row_id)
    )
    hashes, names, sizes = _collect_source_sizes(word_counts)
    targets = capped_targets(
        sizes, weight_fn(names), Fraction(budget) * sum(sizes), max_epochs
    )
    source_rows = zip(hashes, names, sizes, range(len(names)), map(float, targets))
    sources = broadcast_if_small(
        create_small_dataframe(spark, source_rows, _SOURCES_SCHEMA)
    )
    doc_sizes = word_counts.drop("source").join(sources, "source_hash")
    rounded_targets = np.array([round(target) for target in targets], np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), rounded_targets, block_words, shard_blocks, seed
    )
    # Force a sort-merge join: Spark estimates the size of the slots from the small shard count,
    # and would otherwise broadcast them regardless of their actual size.
    slots = schedule.slots(spark, get_shuffle_partitions(spark)).hint("merge")
    joined = _split_into_blocks(doc_sizes, block_words, seed).join(
        slots, ["source_no", "block"]
    )
    spans = joined.withColumn(
        "n_words", F.least("available", F.col("n_words") - F.col("offset"))
    )
    return Mixture(
        docs, doc_sizes, spans.filter(F.col("n_words") > 0).drop("available")
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    exact_weights = [Fraction(weight) for weight, _ in zip(weights, sizes, strict=True)]
    if any(weight < 0 for weight in exact_weights):
        raise ValueError("a weight is negative")
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(exact_weights)
    nonzero_indices = [i for i, weight in enumerate(exact_weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / exact_weights[i]):
        targets[i] = min(
            total * exact_weights[i] / remaining_weight, max_epochs * sizes[i]
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return targets


def _text_key() -> list[Column]:
    return [*document_key(), F.xxhash64("source").alias("source_hash")]


def _collect_source_sizes(word_counts: DataFrame) -> list[list]:
    """Collect the source hashes, names and sizes, sorted by name with nulls last."""
    totals = word_counts.groupBy("source_hash", "source").agg(F.sum("size"))
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    rows.sort(key=lambda row: (row.source is None, row.source))
    return [[row[column] for row in rows] for column in range(3)]


def _split_into_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return each document's word range and in-block offset for every block it overlaps."""
    non_empty = doc_sizes.filter(F.col("size") > 0).select(
        "row_id", *_TEXT_KEY, "size", "source_no"
    )
    sort_keys = [F.xxhash64(F.lit(seed), *DOCUMENT_KEY), "row_id"]
    running_sums = with_running_sums(non_empty, ["source_no"], sort_keys, ["size"])
    start = F.col("running_size") - F.col("size")
    end = F.col("running_size")
    block_indices = F.sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return running_sums.withColumn("block", F.explode(block_indices)).select(
        *non_empty.columns,
        "block",
        (span_start - block_start).alias("offset"),
        (span_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - span_start).alias("available"),
    )


def _extract_passages(text: Column, spans: Column) -> Column:
    """Extract the text of each word span, preserving the whitespace after each word."""

    def extract_passage(words: Column, span: Column) -> Column:
        first_word = span["first_word"].cast("int")
        n_words = span["n_words"].cast("int")
        return F.array_join(F.slice(words, first_word + 1, n_words), "")

    return let(
        F.regexp_extract_all(text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        lambda words: F.transform(spans, lambda span: extract_passage(words, span)),
    )
