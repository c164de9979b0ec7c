"""Near-duplicate detection with SimHash (Charikar, 2002).

A single pass reduces each document to a 64-bit fingerprint of its word shingles. All documents with
the same fingerprint collapse into one node. ``covering`` adds an edge between every pair of nodes
within the Hamming distance threshold, and each connected component is a duplicate group.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.covering import TILE_SIZE, find_hamming_edges
from wardline.llm.documents import (
    DOCUMENT_KEY,
    ROW,
    WHITESPACE_PATTERN,
    document_key,
    with_document_key,
    deduplicate_by_key,
    limit_arrow_batch_size,
)
from wardline.operators.components import connected_components
from wardline.operators.skew import broadcast_if_small, broadcast_or_salted_join
from wardline.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_CHUNK_BYTES = 1 << 18
_SPACE = re.compile(WHITESPACE_PATTERN.encode())


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the full text's SimHash as a bigint: the bits set in over half its shingle hashes.

    Text is ASCII-lowercased and split on whitespace. Each shingle's words are joined with spaces
    and hashed with XXH64. Repeated shingles count each time. Text with too few words forms a single
    shingle; null text or text with no words returns 0. Long texts are processed in chunks.
    """
    limit_arrow_batch_size()

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(raw.as_py() or b"", shingle_words) for raw in texts
        ]
        return pa.array(values, pa.int64())

    return fingerprints((F.col(text) if isinstance(text, str) else text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and document key.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest ``doc_id`` in the component, nulls last, and ``kept`` flags that canonical
    document. Texts with no words form one group. Rows with the same id and text get the same
    result, other columns are ignored, and empty input returns no rows.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", *document_key(), fingerprint))
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance, tile_size)
    )
    labelled_nodes = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicate_nodes = materialize(
        labelled_nodes.filter(F.col("component").isNotNull() | (F.col("n") > 1)).select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_keys = duplicate_nodes.groupBy("component").agg(F.min("first").alias("first"))
    canonical_docs = min_keys.select("component", "first.doc_id", "first.text_hash")
    canonical_docs = materialize(
        canonical_docs.toDF("component", "keep_id", "keep_hash")
    )
    canonical_lookup = broadcast_or_salted_join(
        duplicate_nodes.drop("first"), canonical_docs, ["component"], "fingerprint"
    )
    joined = broadcast_or_salted_join(
        fingerprints, materialize(canonical_lookup), ["fingerprint"], "id_hash"
    )
    is_singleton = F.col("component").isNull()
    is_canonical = F.expr("doc_id <=> keep_id AND text_hash = keep_hash")
    return joined.select(
        "doc_id",
        "fingerprint",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("keep_id"))
        .alias("component_id"),
        (is_singleton | is_canonical).alias("kept"),
        *DOCUMENT_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialize(groups.filter(~F.col("kept")).select(*DOCUMENT_KEY))
    canonical_docs = with_document_key(docs).join(
        broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "left_anti"
    )
    return deduplicate_by_key(canonical_docs, DOCUMENT_KEY).select(f"{ROW}.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _iter_shingle_chunks(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield each chunk's shingles, carrying its trailing words over to the next chunk."""
    words, start, has_shingle = [], 0, False
    while start < len(text):
        space = _SPACE.search(text, start + _CHUNK_BYTES)
        end = space.end() if space else len(text)
        words += text[start:end].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*[words[i:] for i in range(size)]))
            words, has_shingle = words[len(words) - size + 1 :], True
        start = end
    if words and not has_shingle:
        yield iter([b" ".join(words)])
