"""Small test corpora. All texts, addresses and keys in the corpus tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import create_small_dataframe

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row row_id id_hash text_hash source_hash hash content priority variant group_size keep_id "
    "kept fingerprint component place lines line_no leaf tokens template recurring dropped cleaned "
    "size target taken spans block epoch start length ids offset sequence_id piece is score host "
    "path rule verdict label id known tested _salt a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    schema = "doc_id bigint, text string, lang string, source string"
    return create_small_dataframe(spark, padded, schema).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def generate_text(
    n_words: int, seed: int, syllables: str = "th er on an re he in ed nd ha at es"
) -> str:
    """Generate random words of two to four syllables, so texts don't share lines by accident."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and huge texts, and duplicate rows/ids."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\r\n\x0b\x0c", "en", "web"),
        (4, "1234 -- 😀", "en", None),
        (None, generate_text(30, 1), "en", "web"),
        *[(5, generate_text(40, 2), "en", "books")] * 2,
        (5, generate_text(20, 3), None, "books"),
        (-(2**63), "Émile\N{NO-BREAK SPACE}ÉCRIT\0 İ ß", "en", "web"),
        (2**63 - 1, generate_text(60_000, 4), "en", "books"),
    ]
