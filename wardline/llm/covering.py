"""Link 64-bit fingerprints within a Hamming radius, with no false negatives.

Covering locality-sensitive hashing (Pagh, "Locality-sensitive hashing without false negatives",
2016) assigns each bit a non-zero binary vector of length ``radius + 1``, and has one mask for each
such vector: the bits whose own vector has an odd dot product with it. The vectors of any ``radius``
bits cannot span the whole space, so some mask excludes them all, and a pair that differs only in
those bits shares a bucket under that mask.

Candidate pairs are never materialised as rows. A task compares the members of a bucket and returns
a spanning forest of their edges. A skewed bucket is split into a few tiles, and each pair of tiles
forms a cell: a bounded unit of work for one task. A bucket that would need more tiles than there
are masks is rehashed with another family of masks. As a result, no bucket is truncated or has to
fit in one partition, and the work per fingerprint is bounded regardless of its group's size.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.shaping import union_by_name
from wardline.operators.skew import broadcast_or_salted_join
from wardline.sources.scratch import materialize

TILE_SIZE = 512

_CHUNK_ROWS = 1 << 18


def covering_masks(radius: int, family: int = 0) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bits are all excluded by some mask."""
    rng = np.random.default_rng(family)
    vectors = np.arange(1, 2 ** (radius + 1))
    bit_vectors = rng.permutation(np.resize(rng.permutation(vectors), 64))
    mask_bits = np.bitwise_count(vectors[:, None] & bit_vectors) & 1
    return np.packbits(mask_bits, bitorder="little").view("<i8").tolist()


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within the radius.

    ``fingerprints`` is a materialised table of distinct values in a bigint column ``fingerprint``.
    """
    remaining = fingerprints.select("fingerprint", F.lit(0).alias("bucket"))
    cells = []
    for family in count():
        masks = covering_masks(radius, family)
        members = _assign_buckets(remaining, masks)
        tile_counts = members.groupBy("bucket").agg(
            F.ceil(F.count("*") / tile_size).alias("n_tiles")
        )
        skewed_buckets = materialize(tile_counts.filter(F.col("n_tiles") > 1))
        with_tile_counts = broadcast_or_salted_join(
            members, skewed_buckets, ["bucket"], "fingerprint"
        ).fillna({"n_tiles": 1})
        needs_rehash = F.col("n_tiles") > len(masks)
        cells.append(_assign_cells(with_tile_counts.filter(~needs_rehash)))
        if skewed_buckets.filter(needs_rehash).isEmpty():
            break
        remaining = materialize(with_tile_counts.filter(needs_rehash))

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_ids, values in _iter_cell_chunks(batches):
            yield _spanning_forest(cell_ids, values, radius)

    sorted_cells = union_by_name(cells).repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(find_partition_edges, "a bigint, b bigint")


def _assign_buckets(df: DataFrame, masks: list[int]) -> DataFrame:
    """Explode to one row per fingerprint and mask, subdividing each bucket by the masked bits."""
    mask = F.posexplode(F.lit(masks).cast("array<bigint>")).alias("table", "mask")
    bucket = F.xxhash64(
        "bucket", "table", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return df.select("*", mask).select("fingerprint", bucket.alias("bucket"))


def _assign_cells(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile pair containing it. Hash collisions merge cells."""
    tile = F.pmod(F.xxhash64("fingerprint"), "n_tiles")
    other_tile = F.col("other")
    paired = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    cell = F.xxhash64("bucket", F.least(tile, other_tile), F.greatest(tile, other_tile))
    return paired.select(cell.alias("cell"), "fingerprint")


def _iter_cell_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield bounded chunks of sorted cell IDs and fingerprints, split only at cell boundaries."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(
            np.stack([batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()])
        )
        n_buffered += batch.num_rows
        if n_buffered >= _CHUNK_ROWS:
            rows = np.concatenate(buffer, axis=1)
            last_cell_start = np.searchsorted(rows[0], rows[0, -1])
            yield rows[:, :last_cell_start]
            buffer = [rows[:, last_cell_start:]]
            n_buffered = 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _spanning_forest(
    cell_ids: np.ndarray, values: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches by comparing each cell's rows at increasing offsets."""
    bits = values.view(np.uint64)
    root = np.arange(len(values))
    cell_end = np.searchsorted(cell_ids, cell_ids, "right")
    rows, offset = root.copy(), 1
    while len(rows := rows[rows + offset < cell_end[rows]]):
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        root = _union_components(root, matches, matches + offset)
        offset += 1
    linked = np.flatnonzero(values != values[root])
    return pa.record_batch({"a": values[linked], "b": values[root[linked]]})


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
    return root
