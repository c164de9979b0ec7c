"""Queries that run the corpus operators with production settings, given a session and a data directory."""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import language, secret_scan, url_filter
from wardline.llm.documents import ROW, null_to_empty, read_documents, read_pages
from wardline.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from wardline.llm.html_extraction import extract_main_text, train_labeller
from wardline.llm.line_dedup import drop_recurring_lines
from wardline.llm.mixing import Mixture, mix_sources
from wardline.llm.packing import SEQUENCE_TOKENS, pack_pieces
from wardline.llm.simhash import near_duplicate_groups
from wardline.llm.tokenizing import token_pieces
from wardline.llm.url_filter import ALLOW, BLOCK, Rule
from wardline.llm.winnowing import winnow

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
N_FOLDS = 5


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    profiles = language.train_profiles(docs.filter(fold != 0))
    prediction = language.identify_language("text", profiles).alias("guess")
    return docs.select("doc_id", prediction).select(
        "doc_id",
        F.coalesce(fold == 0, F.lit(True)).alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose text differs only in whitespace, and mark the longest as kept."""
    docs = read_documents(spark, data_dir)
    return find_exact_duplicates(
        docs, remove_whitespace("text"), F.length(null_to_empty("text"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a tree model trained on abusive hostnames."""
    pages = read_pages(spark, data_dir)
    model = url_filter.fit_url_model(url_filter.label_by_host_terms(pages))
    return url_filter.classify_urls(pages, model, URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mixture samples from each document."""
    return training_mixture(read_documents(spark, data_dir)).usage()


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    pieces = token_pieces(
        read_documents(spark, data_dir), get_tokenizer_path(), SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with recurring templates and return each document's text and line counts."""
    cleaned = drop_recurring_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(f"{ROW}.*", "n_lines", "n_lines_dropped")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    scanned = secret_scan.find_secrets(read_documents(spark, data_dir))
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.CANDIDATE_PATTERN.kind
    )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return scanned.select(
        "doc_id",
        *[
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secret_scan.PATTERNS
        ],
        F.sha2(secret_scan.format_spans(pattern_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(F.col("spans")).alias("spans"),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowed ``hashes`` and their ``positions``."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", winnow("text").alias("chosen")).select(
        "doc_id", "chosen.*"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = read_pages(spark, data_dir)
    texts = pages.select(
        "page_id", "url", extract_main_text("html", train_labeller(pages)).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def training_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture 1.5 times the corpus size, weighting sources 3, 1, 2, 3, ... in name order."""

    def assign_weights(sources: list[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, assign_weights, MIX_BUDGET, MIX_MAX_EPOCHS)


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
