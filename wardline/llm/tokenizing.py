"""Tokenize documents with a ``tokenizers`` library file and split the token ids into pieces.

The file is read on the driver and broadcast, so executors don't need a local copy.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wardline.llm.documents import let, limit_arrow_batch_size

SEPARATOR_ID = 0
ID_BYTES = 4

# The byte-level pre-tokenizer's split regex, and the bytes that map to themselves in its
# vocabulary. All other bytes map to code points starting at 256.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Lookup table of UTF-8 bytes that can only start non-whitespace characters.
_STARTS_WORD = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_LONG_WORD_BYTES = 1 << 15
_BATCH_WORDS = 1 << 12
_BATCH_ROWS = 256


class Encoder:
    """Encodes text to the same ids as ``tokenizers``, without adding special tokens.

    Plain byte-level BPE never merges across the space before a word, so the fast path splits a
    batch's texts there and encodes each distinct word once, using ``tiktoken`` with the same
    vocabulary. Other tokenizer types, and texts containing a special token or an oversized word,
    fall back to the slower ``tokenizers`` library.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._general = None
        config = json.loads(tokenizer_json)
        self._special = [token["content"].encode() for token in config["added_tokens"]]
        if ranks := _byte_ranks(config):
            self._fast = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        else:
            self._fast = None

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        word_starts = [self._word_starts(text) for text in texts]
        fast_inputs = [
            (text, starts)
            for text, starts in zip(texts, word_starts)
            if starts is not None
        ]
        encoded = self._encode_by_words(*zip(*fast_inputs)) if fast_inputs else iter(())
        return [
            self._encode_generally(text.decode()) if starts is None else next(encoded)
            for text, starts in zip(texts, word_starts)
        ]

    def _word_starts(self, text: bytes) -> np.ndarray | None:
        """Return offsets of word-leading spaces and the text's end, or None to use the fallback."""
        if self._fast is None or any(token in text for token in self._special):
            return None
        data = np.frombuffer(text, np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        starts = np.append(spaces[_STARTS_WORD[data[spaces + 1]]], len(text)).astype(
            np.int32
        )
        is_long = len(text) > _LONG_WORD_BYTES
        has_oversized_word = (
            is_long and np.diff(starts, prepend=0).max() > _LONG_WORD_BYTES
        )
        return None if has_oversized_word else starts

    def _encode_by_words(
        self, texts: Sequence[bytes], word_starts: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        suffixes = [text[starts[0] :] for text, starts in zip(texts, word_starts)]
        offsets = np.cumsum(np.concatenate([[0], *map(np.diff, word_starts)]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(suffixes))]
        all_words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        words = all_words.dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        word_index = 0
        ids = ids_per_word.values.to_numpy()
        bounds = ids_per_word.offsets.to_numpy()
        for text, starts in zip(texts, word_starts):
            prefix_ids = self._encode_quickly(text[: starts[0]])
            yield np.concatenate(
                [
                    prefix_ids,
                    ids[bounds[word_index] : bounds[word_index + len(starts) - 1]],
                ]
            )
            word_index += len(starts) - 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids per word by byte offset."""
        _, offsets, data = words.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(words) + 1)
        batch_bounds = [*bounds[::_BATCH_WORDS], bounds[-1]]
        batches = (
            data[start:end].to_pybytes() for start, end in pairwise(batch_bounds)
        )
        ids = np.concatenate([self._encode_quickly(batch) for batch in batches])
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, bounds, "right"), ids
        )

    def _encode_quickly(self, text: bytes) -> np.ndarray:
        return self._fast.encode_to_numpy(text.decode(), disallowed_special=())

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        (encoding,) = self._general.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize each full text, append a separator and split into pieces of ``max_tokens``.

    The last piece may be shorter. Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and
    ``ids`` (packed little-endian uint32). Null or empty text yields only the separator. Each row is
    a separate document, including duplicates and null ids. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = docs.select("doc_id", "text")
    return split_into_pieces(
        tokenize_rows(texts, tokenizer_path, separator_id), max_tokens
    )


def tokenize_rows(
    df: DataFrame, tokenizer_path: str, separator_id: int = SEPARATOR_ID
) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``, both including the trailing separator."""
    limit_arrow_batch_size()
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    separator = separator_id.to_bytes(ID_BYTES, "little")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            passthrough = batch.drop_columns("text")
            encoded = encoder.encode([text.as_py() or b"" for text in batch["text"]])
            for start in range(0, len(encoded), _BATCH_ROWS):
                row_slice = slice(start, start + _BATCH_ROWS)
                packed_ids = pa.array(
                    [
                        ids.astype("<u4").tobytes() + separator
                        for ids in encoded[row_slice]
                    ]
                )
                counts = pa.array([len(ids) + 1 for ids in encoded[row_slice]])
                yield passthrough[row_slice].append_column(
                    "ids", packed_ids
                ).append_column("n_tokens", counts)

    texts = df.withColumn("text", F.make_valid_utf8("text").cast("binary"))
    token_schema = StructType.fromDDL("ids binary, n_tokens bigint")
    return texts.mapInArrow(
        tokenize, StructType([*df.drop("text").schema, *token_schema])
    )


def split_into_pieces(tokens: DataFrame, max_tokens: int) -> DataFrame:
    """Explode ``tokenize_rows`` output into pieces with ``start``, ``length`` and ``doc_tokens``."""
    n_tokens = F.col("n_tokens")

    def build_piece(start: Column) -> Column:
        length = F.least(n_tokens - start, F.lit(max_tokens))
        return F.struct(
            start.alias("start"), length.alias("length"), n_tokens.alias("doc_tokens")
        )

    pieces = F.transform(
        F.sequence(F.lit(0), n_tokens - 1, F.lit(max_tokens)), build_piece
    )
    passthrough_columns = tokens.drop("ids", "n_tokens").columns
    return tokens.select(
        *passthrough_columns, F.inline(attach_token_ids(pieces, F.col("ids")))
    )


def attach_token_ids(pieces: Column, ids: Column) -> Column:
    """Add to each piece in the array the slice of ``ids`` given by its ``start`` and ``length``."""

    def with_ids(piece: Column, doc_ids: Column) -> Column:
        byte_offset, n_bytes = (
            piece[name].cast("int") * ID_BYTES for name in ("start", "length")
        )
        return piece.withField("ids", F.substring(doc_ids, byte_offset + 1, n_bytes))

    return let(
        ids, lambda doc_ids: F.transform(pieces, lambda piece: with_ids(piece, doc_ids))
    )


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks for a plain byte-level BPE with ids in merge order, else None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
    ):
        return None
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if not (np.diff([vocabulary[token] for token in merged_tokens]) > 0).all():
        return None
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, start=256)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in [*map(chr, byte_decoder), *merged_tokens]
    }
