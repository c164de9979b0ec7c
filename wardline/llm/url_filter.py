"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

Parsing, features, rules and trees are all Spark SQL expressions. MLlib fits the trees on a bounded
sample of the labelled URLs. They are then compiled to a sum of CASE expressions, so scoring a
crawl takes a single pass with no Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.functions.aggregates import total
from wardline.llm.documents import let, null_to_empty
from wardline.operators.skew import broadcast_or_salted_join
from wardline.sources.scratch import materialize, new_scratch_path

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 20_000
N_TREES = 15
TREE_DEPTH = 4

# Hostname keywords that indicate gambling, drug, adult, advertising and spam sites.
ABUSE_TERMS = (
    "casino poker bet bets betting pills viagra cialis adult porn xxx ads adserver tracker spam"
).split()

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SUFFIXES = ("host_suffix", "file_suffix")
# Pseudo-count that smooths each suffix's block rate towards the global rate.
_PRIOR_WEIGHT = 20
_SEED = 11


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A SQL expression for the log-odds of "block", plus the suffix statistics used in training."""

    log_odds: str
    block_rate: float
    suffix_statistics: dict[str, DataFrame]


def label_by_host_terms(
    urls: DataFrame, terms: Sequence[str] = ABUSE_TERMS
) -> DataFrame:
    """Bootstrap labels for an unlabelled crawl: ``blocked`` if any host word is in ``terms``."""
    words = F.split(_url_components()["host"], "[^a-z]+")
    blocklist = F.lit(list(terms)).cast("array<string>")
    return urls.select("url", F.arrays_overlap(words, blocklist).alias("blocked"))


def fit_url_model(
    labelled: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    n_trees: int = N_TREES,
    depth: int = TREE_DEPTH,
) -> UrlModel:
    """Fit a model on ``url`` and the boolean ``blocked``, dropping rows where either is null.

    Suffix statistics use all rows; the trees train on a hash-based sample of at most ``max_urls``.
    If there is only one class, it is predicted for every URL. With no rows, every URL is allowed.
    """
    non_null = labelled.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    parsed = materialize(non_null.withColumns(_url_components()))
    n_urls, n_blocked = parsed.agg(F.count("*"), total("label")).first()
    block_rate = n_blocked / max(n_urls, 1)
    statistics = {
        name: _compute_suffix_statistics(parsed, name, n_urls, block_rate)
        for name in _SUFFIXES
    }
    sample = _sample_by_hash(parsed, n_urls, max_urls)
    examples = materialize(_with_features(sample, statistics, block_rate, "url"))
    return UrlModel(_fit_trees(examples, n_trees, depth), block_rate, statistics)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    id_column: str = "page_id",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with ties going to the first. If no rule matches, the verdict
    is "block" when the predicted probability exceeds 0.5. A URL that is null or lacks "://" has an
    empty host and path and is classified by the model. Duplicate rows get the same result, other
    columns are ignored, and empty input returns no rows.
    """
    parsed = pages.select(F.col(id_column).alias("id"), "url").withColumns(
        _url_components()
    )
    features = _with_features(parsed, model.suffix_statistics, model.block_rate, "id")
    probability = 1 / (1 + F.exp(-F.expr(model.log_odds)))
    scored = features.withColumns(
        {"fit": _match_rule(rules), "block_probability": probability}
    )
    prediction = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", prediction).alias("verdict"),
        "block_probability",
    )


def entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits, or 0 for empty text."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - let(frequency, lambda p: p * F.log2(p))

    characters = F.array_distinct(F.split(text, ""))
    return F.when(
        text != "", F.aggregate(characters, F.lit(0.0), add_entropy_term)
    ).otherwise(0.0)


def _url_components() -> dict[str, Column]:
    host, path, query = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, n) for n in (1, 2, 3)
    )
    host = F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    return {
        "host": host,
        "path": path,
        "query": query,
        "host_suffix": F.substring_index(host, ".", -1),
        "file_suffix": F.lower(
            F.regexp_extract(path, r"\.([A-Za-z][A-Za-z0-9]{0,4})\z", 1)
        ),
    }


def _lexical_features() -> dict[str, Column]:
    url = null_to_empty("url")
    host = F.col("host")
    path = F.col("path")
    query = F.col("query")

    def match_count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return match_count(text, pattern) / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": match_count(host, "[^.]+"),
        "path_depth": match_count(path, "[^/]+"),
        "host_hyphens": match_count(host, "-"),
        "url_digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_vowel_ratio": match_ratio(host, "[aeiou]"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": match_count(query, "[^&;]+"),
        "query_length": F.length(query),
        "n_escapes": match_count(url, "%[0-9A-Fa-f]{2}"),
    }


def _feature_names() -> list[str]:
    statistics = [
        f"{suffix}_{metric}" for suffix in _SUFFIXES for metric in ("share", "rate")
    ]
    return [*_lexical_features(), *statistics]


def _compute_suffix_statistics(
    parsed: DataFrame, suffix: str, n_urls: int, block_rate: float
) -> DataFrame:
    """Compute each suffix's share of the labelled URLs and its smoothed block rate."""
    rate = (F.sum("label") + _PRIOR_WEIGHT * block_rate) / (
        F.count("*") + _PRIOR_WEIGHT
    )
    share = F.count("*") / max(n_urls, 1)
    return materialize(
        parsed.groupBy(suffix).agg(
            share.alias(f"{suffix}_share"), rate.alias(f"{suffix}_rate")
        )
    )


def _with_features(
    parsed: DataFrame,
    suffix_statistics: dict[str, DataFrame],
    block_rate: float,
    salt_column: str,
) -> DataFrame:
    """Add all feature columns, salting the joins by ``salt_column`` to handle skewed suffixes."""
    for suffix, statistics in suffix_statistics.items():
        defaults = {f"{suffix}_share": 0.0, f"{suffix}_rate": block_rate}
        parsed = broadcast_or_salted_join(
            parsed, statistics, [suffix], salt_column
        ).fillna(defaults)
    return parsed.withColumns(_lexical_features())


def _sample_by_hash(parsed: DataFrame, n_urls: int, max_urls: int) -> DataFrame:
    """Take the distinct rows with the lowest hashes, prefiltering to about ``2 * max_urls``."""
    hash_fraction = F.pmod(F.xxhash64("url"), F.lit(1 << 40)) / (1 << 40)
    prefiltered = parsed.filter(hash_fraction <= 2 * max_urls / max(n_urls, 1))
    return prefiltered.distinct().orderBy(hash_fraction, "url", "label").limit(max_urls)


def _fit_trees(examples: DataFrame, n_trees: int, depth: int) -> str:
    n_examples, n_blocked = examples.agg(F.count("*"), total("label")).first()
    if n_blocked in (0, n_examples):
        return f"ln({n_blocked + 1}D / {n_examples - n_blocked + 1}D)"
    spark = examples.sparkSession
    feature_names = _feature_names()
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=_SEED
    )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    ensemble = classifier.fit(assembler.transform(examples))
    # PySpark doesn't expose tree nodes, so read them from the saved model.
    model_path = new_scratch_path(spark, "url-trees")
    ensemble.write().session(spark).save(model_path)
    nodes = _read_tree_nodes(spark, model_path)
    # MLlib's GBT margin is half the log-odds, so double the weights.
    return " + ".join(
        f"{2 * weight!r}D * {_tree_to_sql(nodes, tree_id, 0, feature_names)}"
        for tree_id, weight in enumerate(ensemble.treeWeights)
    )


def _read_tree_nodes(
    spark: SparkSession, model_path: str
) -> dict[tuple[int, int], Row]:
    rows = spark.read.parquet(f"{model_path}/data").collect()
    return {(row.treeID, row.nodeData.id): row.nodeData for row in rows}


def _tree_to_sql(
    nodes: dict[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    feature_names: list[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.prediction!r}D"
    children = (node.leftChild, node.rightChild)
    left, right = (
        _tree_to_sql(nodes, tree_id, child, feature_names) for child in children
    )
    feature, (threshold,) = (
        feature_names[node.split.featureIndex],
        node.split.leftCategoriesOrThreshold,
    )
    return f"CASE WHEN {feature} <= {threshold!r}D THEN {left} ELSE {right} END"


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    candidates = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )
