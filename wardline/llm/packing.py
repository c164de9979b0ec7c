"""Pack pieces of tokenized documents into fixed-capacity sequences with little padding.

Only the histogram of piece lengths is collected to the driver. ``cutting_stock`` turns it into
packing patterns, each with a sequence count. Pieces are ranked within each length using range
partitioning, so a common length is distributed across all tasks. Each piece's sequence and offset
are then computed from its rank.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.aggregates import integer_divide
from wardline.llm.cutting_stock import Pattern, plan_patterns
from wardline.llm.documents import (
    DOCUMENT_KEY,
    ROW,
    document_key,
    with_document_key,
    deduplicate_by_key,
)
from wardline.llm.tokenizing import (
    ID_BYTES,
    split_into_pieces,
    tokenize_rows,
    attach_token_ids,
)
from wardline.operators.ordering import with_rank
from wardline.sources.scratch import as_parquet
from wardline.sources.tables import create_small_dataframe

SEQUENCE_TOKENS = 1024

_PLACEMENTS_SCHEMA = (
    "place_length bigint, first_rank bigint, n_places bigint, "
    "first_sequence bigint, n_sequences bigint, first_offset bigint"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize and pack documents, like ``pack_pieces`` on ``token_pieces`` but with far less disk.

    Token IDs are larger than their text and compress worse. The text is therefore tokenized once
    to get lengths, joined to its placements, and tokenized again; no token ID is stored or shuffled.
    """
    texts = docs.select("doc_id", "text")
    # Group placements by input partition to bound the array size for heavily duplicated rows.
    keyed = texts.select("*", *document_key(), F.spark_partition_id().alias("part"))
    tokenized = tokenize_rows(keyed, tokenizer_path)
    packed = pack_pieces(split_into_pieces(tokenized, capacity).drop("ids"), capacity)
    placement = F.struct("start", "length", "doc_tokens", "sequence_id", "offset")
    placements = packed.groupBy(*DOCUMENT_KEY, "part").agg(
        F.collect_list(placement).alias("places")
    )
    joined = deduplicate_by_key(with_document_key(texts), DOCUMENT_KEY).join(
        placements, DOCUMENT_KEY
    )
    retokenized = tokenize_rows(joined.select(f"{ROW}.*", "places"), tokenizer_path)
    return retokenized.select(
        "doc_id", F.inline(attach_token_ids(F.col("places"), F.col("ids")))
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 in pattern order, so shuffle them before training. The pieces in
    a sequence are contiguous from offset 0. Pieces of equal length are ordered by a hash of
    ``doc_id`` and ``start``; duplicate rows each get their own placement. Existing ``sequence_id``
    and ``offset`` columns are overwritten, and others pass through. Empty input produces no rows.
    """
    piece = F.struct("*").alias("piece")
    indexed = pieces.select(piece, F.monotonically_increasing_id().alias("piece_id"))
    materialized = as_parquet(indexed, "pieces")
    sort_key = F.xxhash64("piece.doc_id", "piece.start").alias("turn")
    lengths = materialized.select("piece_id", "piece.length", sort_key)
    histogram = dict(lengths.groupBy("length").count().limit(capacity + 1).collect())
    plan = plan_patterns(histogram, capacity)
    # Safe to broadcast: the plan has a few patterns per length, so the capacity bounds its size.
    placements = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession, _iter_placements(plan), _PLACEMENTS_SCHEMA
        )
    )
    ranked = with_rank(lengths, ["length"], ["turn", "piece_id"], "rank")
    index = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("length") == F.col("place_length"))
        & (index >= 0)
        & (index < F.col("n_places"))
    )
    offset = F.col("first_offset") + integer_divide(
        index, F.col("n_sequences")
    ) * F.col("length")
    assignments = ranked.join(placements, join_condition).select(
        "piece_id",
        (F.col("first_sequence") + index % F.col("n_sequences")).alias("sequence_id"),
        offset.alias("offset"),
    )
    piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    packed = materialized.join(assignments, "piece_id").select(
        piece.withField("offset", F.col("offset"))
    )
    return packed.toDF("piece").select("piece.*")


def assemble_sequences(packed: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return zero-padded ``ids``, ``n_tokens`` and piece ``offsets`` for each ``sequence_id``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(ids, ID_BYTES * capacity, F.lit(b"\0")).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _iter_placements(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a placement row with the assigned rank range for each length in each pattern."""
    n_assigned, first_sequence = Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(pattern).items():
            n_placements = count * n_sequences
            yield length, n_assigned[
                length
            ] + 1, n_placements, first_sequence, n_sequences, offset
            n_assigned[length] += n_placements
            offset += count * length
        first_sequence += n_sequences
