"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. All but
the last preserve the ``documents`` schema, including any extra columns. Every stage accepts empty
input; see the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import language
from wardline.llm.documents import ROW, WORD_PATTERN, read_documents
from wardline.llm.line_dedup import drop_recurring_lines
from wardline.llm.packing import pack_documents
from wardline.llm.queries import get_tokenizer_path, training_mixture
from wardline.llm.simhash import drop_near_duplicates
from wardline.sources.scratch import as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no matching language profile, and relabel the rest."""
    return language.filter_by_language(docs, language.train_profiles(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template, and drop documents this leaves with no words."""
    cleaned = drop_recurring_lines(docs)
    should_keep = (F.col("n_lines_dropped") == 0) | F.col(f"{ROW}.text").rlike(
        WORD_PATTERN
    )
    return cleaned.filter(should_keep).select(f"{ROW}.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest doc_id."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document sampled twice yields two rows with its id."""
    return training_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's pieces with token ids and positions, for ``packing.assemble_sequences``."""
    return pack_documents(docs, get_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = as_parquet(stage(spark, docs, sf_dir), name)
    return docs
