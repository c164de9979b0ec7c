"""Schedule a mixture by assigning a source block to each slot of each output shard.

Each shard samples its per-source block counts from a multinomial distribution over the remaining
source quotas, so shard composition varies randomly while the totals are met exactly. A source's
k-th draw is the k-th entry of a pseudorandom permutation of its blocks, reshuffled every epoch.

The schedule is deterministic given the seed, and any task can compute any shard independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SLOTS_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, n_words bigint"
# Counts are sampled for up to this many shard ranges, then recursively down to single shards.
_FAN_OUT = 256
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Schedule:
    """A sampling schedule defined by per-source sizes and targets (in words) and the output layout."""

    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def slots(self, spark: SparkSession, max_partitions: int) -> DataFrame:
        """Return one row per slot. Blocks are partial only at the end of an epoch or source target."""
        n_shards = self._n_shards()
        shards = spark.range(
            n_shards, numPartitions=max(min(n_shards, max_partitions), 1)
        )
        return shards.mapInArrow(self._fill_shards, _SLOTS_SCHEMA)

    def _blocks_per_epoch(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    def _quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.targets, np.maximum(self.sizes, 1))
        return epochs * self._blocks_per_epoch() - (-remainder // self.block_words)

    def _n_shards(self) -> int:
        return -(-int(self._quotas().sum()) // self.shard_blocks)

    def _fill_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        quotas = self._quotas()
        for batch in batches:
            requested = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for allocation in self._draw(
                range(self._n_shards()), 0 * quotas, quotas, requested
            ):
                yield self._fill(*allocation)

    def _draw(
        self, shards: range, offsets: np.ndarray, quotas: np.ndarray, requested: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each requested shard with its per-source draw offsets and block counts."""
        if len(shards) == 1:
            yield shards.start, offsets, quotas
            return
        rng = np.random.default_rng([self.seed, shards.start, len(shards)])
        step = 1
        while step * _FAN_OUT < len(shards):
            step *= _FAN_OUT
        for start in range(0, len(shards), step):
            subrange = shards[start : start + step]
            counts = _capped_multinomial(rng, len(subrange) * self.shard_blocks, quotas)
            if subrange.start < requested.stop and requested.start < subrange.stop:
                yield from self._draw(subrange, offsets, counts, requested)
            offsets = offsets + counts
            quotas = quotas - counts

    def _fill(
        self, shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(counts)), counts)
        draw_index = (offsets - np.cumsum(counts) + counts)[source] + np.arange(
            len(source)
        )
        epoch, position = np.divmod(draw_index, self._blocks_per_epoch()[source])
        size = self.sizes[source]
        block_words = self.block_words
        # A source's partial block comes last in each epoch, so the cumulative word count is known.
        is_full = position < size // block_words
        block = position.copy()
        key = _splitmix64(
            _splitmix64(source + (self.seed << 32)) + epoch.astype(np.uint64)
        )
        block[is_full] = permute_indices(
            position[is_full], size[is_full] // block_words, key[is_full]
        )
        remaining_words = self.targets[source] - epoch * size - position * block_words
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self.seed, shard, 1]).permutation(
                    len(source)
                ),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "n_words": np.minimum(
                    np.minimum(size - block * block_words, remaining_words), block_words
                ),
            }
        )


def permute_indices(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by ``key``.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    value = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = value[pending] >> bits
        right = value[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left ^ _splitmix64(key[pending] ^ (right << 3 | round_no)) & mask,
            )
        value[pending] = left << bits | right
        pending = pending[value[pending].view(np.int64) >= size[pending]]
    return value.view(np.int64)


def _capped_multinomial(
    rng: np.random.Generator, n_draws: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to ``quotas``, resampling any draws that exceed a quota."""
    counts = np.zeros_like(quotas)
    n_draws = min(n_draws, quotas.sum())
    while shortfall := n_draws - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
