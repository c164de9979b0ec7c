"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every k-gram of ``gram`` code points. The minimum of each ``window``
consecutive hashes is selected with its position, taking the rightmost on ties. Two texts that share
a substring of ``gram + window - 1`` code points are guaranteed to share a hash, whose positions
locate the match. About ``2 / (window + 1)`` of the hashes are selected.

These column functions require no shuffle and read no other columns.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm.documents import let, iter_strings, limit_arrow_batch_size

KGRAM_SIZE = 20
WINDOW_SIZE = 45

# Pack each hash's reversed position within its chunk into the low bits, so that a single min
# finds both the smallest hash and its rightmost position.
_POSITION_BITS = 20
_MAX_POSITION = (1 << _POSITION_BITS) - 1
_WINDOWS_PER_BATCH = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_FINGERPRINT_SCHEMA = "hashes array<bigint>, positions array<int>"


def winnow(
    text: Column | str, gram: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Fingerprint the full text as 44-bit ``hashes`` and their ascending code-point ``positions``.

    Null or empty text has no hashes. Text shorter than a k-gram is hashed as a whole, and text
    shorter than a window yields its minimum hash. Long texts are hashed in chunks. Identical texts
    have identical fingerprints.
    """
    if gram < 1 or not 1 <= window <= _MAX_POSITION - _WINDOWS_PER_BATCH:
        raise ValueError("gram and window must be positive, and window below 983,040")
    limit_arrow_batch_size()

    @F.arrow_udf(_FINGERPRINT_SCHEMA)
    def fingerprints(texts: pa.Array) -> pa.Array:
        winnower = _Winnower(gram, window)
        selected = [winnower.select(doc_text) for doc_text in iter_strings(texts)]
        hashes = pa.array([hashes for hashes, _ in selected], pa.list_(pa.int64()))
        positions = pa.array(
            [positions for _, positions in selected], pa.list_(pa.int32())
        )
        return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])

    return fingerprints(text)


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    union_size = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def shared_positions(a: Column, b: Column) -> Column:
    """Return the start positions of the k-grams in ``a`` whose hashes also appear in ``b``."""

    def filter_positions(overlap: Column) -> Column:
        hashes = overlap["own"]["hashes"]
        shared = overlap["shared"]
        return F.filter(
            overlap["own"]["positions"],
            lambda _, i: F.array_contains(shared, hashes[i]),
        )

    shared = F.array_intersect(a["hashes"], b["hashes"])
    return let(F.struct(a.alias("own"), shared.alias("shared")), filter_positions)


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated "position:hash" entries with hexadecimal hashes."""
    formatted = F.zip_with(
        fingerprint["positions"],
        fingerprint["hashes"],
        lambda position, value: F.concat(
            position.cast("string"), F.lit(":"), F.hex(value)
        ),
    )
    return F.array_join(formatted, ",")


class _Winnower:
    """Winnows text using a polynomial rolling hash modulo 2^64, computed from prefix sums."""

    def __init__(self, gram: int, window: int):
        self.gram, self.window = gram, window
        self.stretch = _WINDOWS_PER_BATCH + window + gram - 2
        self.powers = np.cumprod(np.full(self.stretch, _HASH_BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(self.stretch, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self.countdown = _MAX_POSITION - np.arange(
            _WINDOWS_PER_BATCH + window, dtype=np.uint64
        )

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        n_windows = max(len(text) - self.gram - self.window + 2, 1)
        hashes, positions, last_position = [], [], -1
        for start in range(0, n_windows, _WINDOWS_PER_BATCH):
            keys = self._window_minima(self._hash(text[start : start + self.stretch]))
            chunk_positions = start + (_MAX_POSITION - (keys & _MAX_POSITION)).astype(
                np.int32
            )
            # Skip a chunk's first selection if it duplicates the previous chunk's last.
            n_skip = int(chunk_positions[0] == last_position)
            hashes.append((keys[n_skip:] >> _POSITION_BITS).view(np.int64))
            positions.append(chunk_positions[n_skip:])
            last_position = chunk_positions[-1]
        return np.concatenate(hashes), np.concatenate(positions)

    def _hash(self, chunk: str) -> np.ndarray:
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32) + 1
        gram = min(self.gram, len(code_points))
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self.powers[: len(code_points)], out=prefix_sums[1:])
        hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * self.inverse_powers[
            : len(prefix_sums) - gram
        ]
        return (hashes ^ hashes >> 32) * _MIX_MULTIPLIER

    def _window_minima(self, hashes: np.ndarray) -> np.ndarray:
        keys = (
            hashes >> _POSITION_BITS << _POSITION_BITS | self.countdown[: len(hashes)]
        )
        width, window = 1, min(self.window, len(keys))
        while width < window:
            step = min(width, window - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        is_new = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=is_new[1:])
        return keys[is_new]
