"""Extract the main text from HTML pages with a recurrent block labeller.

A page is a sequence of leaf blocks, each represented by its tag path and hashed words. A
bidirectional LSTM reads the whole sequence and labels every block as main text or boilerplate
(Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020).

The labeller has about 8,000 weights and is trained on a bounded sample of the pages. Extraction
is a single pass with no shuffle, in which each task runs batched inference over many pages.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.bilstm import BiLstm
from wardline.llm.documents import iter_strings, limit_arrow_batch_size
from wardline.llm.html_blocks import Block, vectorize_blocks, leaf_blocks
from wardline.llm.html_labels import LayoutGenerator, labels_from_markup

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 200_000
N_LAYOUTS = 3000

_TRAINING_SEQUENCE_BLOCKS = 100
_BATCH_BLOCKS = 10_000
# Cap word length, since writing systems without spaces would produce paragraph-length tokens.
_LAYOUT_WORD = re.compile(r"\S{1,20}")
_PLACEHOLDER_WORDS = [str(i) for i in range(1000)]


def train_labeller(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, n_layouts: int = N_LAYOUTS
) -> BiLstm:
    """Train on up to ``max_pages`` pages plus synthetic layouts generated from their words.

    Pages are sampled by a hash of ``html``, skipping any larger than ``MAX_TRAINING_PAGE_BYTES``.
    If the sample has no text (e.g. an empty table), the model learns from layout structure alone.
    """
    blocks_by_html = {
        html: leaf_blocks(html) for html in _sample_pages(pages, max_pages)
    }
    texts = [block.text for blocks in blocks_by_html.values() for block in blocks]
    words = [word for text in texts for word in _LAYOUT_WORD.findall(text)]
    layouts = [
        LayoutGenerator(words or _PLACEHOLDER_WORDS, seed).page()
        for seed in range(n_layouts)
    ]
    examples = [(leaf_blocks(layout.html), layout.labels) for layout in layouts]
    examples += [
        (blocks, labels_from_markup(html, blocks))
        for html, blocks in blocks_by_html.items()
    ]
    sequences, labels = [], []
    for blocks, block_labels in examples:
        for start in range(0, len(block_labels), _TRAINING_SEQUENCE_BLOCKS):
            chunk = slice(start, start + _TRAINING_SEQUENCE_BLOCKS)
            sequences.append(vectorize_blocks(blocks[chunk]))
            labels.append(np.array(block_labels[chunk], np.float32))
    return BiLstm.fit(sequences, labels)


def extract_main_text(html: Column | str, labeller: BiLstm) -> Column:
    """Extract a page's main-text blocks, in page order and joined by newlines.

    HTML entities are decoded and whitespace within a block is collapsed. Pages that are null, empty
    or have no main text return an empty string. Malformed markup is parsed on a best-effort basis,
    long pages are labelled as a single sequence, and identical pages produce identical output.
    """
    limit_arrow_batch_size()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for batch in _batch_pages(map(leaf_blocks, iter_strings(pages))):
            is_main = iter(
                labeller.log_odds([vectorize_blocks(blocks) for blocks in batch]) > 0
            )
            for blocks in batch:
                main_blocks = compress(blocks, list(islice(is_main, len(blocks))))
                texts.append("\n".join(block.text for block in main_blocks))
        return pa.array(texts, pa.string())

    return extract(html)


def _sample_pages(pages: DataFrame, max_pages: int) -> list[str]:
    """Collect the pages with the smallest hashes, prefiltering to keep the shuffle small."""
    sample_key = F.pmod(F.xxhash64("html"), F.lit(1 << 40)) / (1 << 40)
    is_candidate = sample_key <= 2 * max_pages / max(pages.count(), 1)
    candidates_df = pages.select("html").filter(
        is_candidate & (F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    )
    return [
        row.html
        for row in candidates_df.distinct()
        .orderBy(sample_key, "html")
        .limit(max_pages)
        .collect()
    ]


def _batch_pages(pages: Iterable[list[Block]]) -> Iterator[list[list[Block]]]:
    batch, n_blocks = [], 0
    for blocks in pages:
        batch.append(blocks)
        n_blocks += len(blocks)
        if n_blocks >= _BATCH_BLOCKS:
            yield batch
            batch, n_blocks = [], 0
    if batch:
        yield batch
