"""Shared operator utilities: input table readers, word patterns and document join keys."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW = "row"
DOCUMENT_KEY = ["id_hash", "text_hash"]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table (page_id, url, html)."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def limit_arrow_batch_size() -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default allows batches of up to 64 MB, and both the JVM and Python hold several
    off-heap buffers of that size. The setting does not affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Lazily decode Arrow strings, treating nulls as empty and replacing invalid UTF-8."""
    return (str(text.as_buffer() or b"", "utf-8", "replace") for text in texts)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark doesn't reuse subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def document_key() -> list[Column]:
    """Return the document join key columns, which work even if ``doc_id`` is null or duplicated."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the join key and nest the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*document_key(), F.struct("*").alias(ROW))


def deduplicate_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one ``row`` per key. A subsequent join on the same key needs no extra shuffle."""
    row_num = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.col(f"{ROW}.doc_id"))
    )
    return df.withColumn("place", row_num).filter(F.col("place") == 1).drop("place")


def replace_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace ``text`` in a row struct, and recompute ``n_chars`` if that column is present."""
    updated_row = row.withField("text", text)
    if "n_chars" in columns:
        return updated_row.withField("n_chars", F.length(text).cast("bigint"))
    return updated_row
