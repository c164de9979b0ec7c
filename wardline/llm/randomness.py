"""Statistical randomness tests for tokens, implemented as Spark SQL expressions.

A generated key is sampled uniformly from the alphabet of its encoding. Words, identifiers, paths
and counters are not: they repeat characters, stay within a character class, or step through the
alphabet. Each test returns a z-score that is approximately standard normal for a uniform sample.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.llm.documents import let

# Ordered by alphabet size: a token gets the first encoding that contains all its characters.
ENCODINGS = {
    "decimal": string.digits,
    "base16": string.digits + "abcdef",
    "base16_upper": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
# Minimum effect size: ordinary text of n characters is assumed to be at least this value times
# sqrt(n) standard deviations from a uniform sample, across the three tests combined. At this value,
# about 1% of long words and identifiers get a p-value below 0.01, as expected.
MIN_TEXT_EFFECT = 1.1

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")


def run_randomness_tests(token: Column, min_effect: float = MIN_TEXT_EFFECT) -> Column:
    """Test a token of two or more characters for randomness, or return null if no encoding matches.

    The result struct contains ``encoding``, the z-scores ``uniformity``, ``runs`` and ``serial``,
    and ``p_value``: the probability that ordinary text of this length looks at least as random.
    The tests have little statistical power on a short token, so its p-value is never small.
    """

    def compute_z_scores(encoding: Column) -> Column:
        z_scores = F.struct(
            encoding["name"].alias("encoding"),
            _uniformity_z_score(token, encoding["alphabet"]).alias("uniformity"),
            _runs_z_score(token, encoding["two_alike"], encoding["three_alike"]).alias(
                "runs"
            ),
            _serial_correlation_z_score(token, encoding["alphabet"]).alias("serial"),
        )
        return F.when(encoding.isNotNull(), z_scores)

    def with_p_value(z: Column) -> Column:
        distance = F.sqrt(z["uniformity"] ** 2 + z["runs"] ** 2 + z["serial"] ** 2)
        return z.withField(
            "p_value", _normal_cdf(distance - min_effect * F.sqrt(F.length(token)))
        )

    return let(let(_detect_encoding(token), compute_z_scores), with_p_value)


def _detect_encoding(token: Column) -> Column:
    """Return the encoding's name, alphabet and same-class probabilities for two and three draws."""
    candidates = []
    for name, alphabet in ENCODINGS.items():
        class_probs = [
            len(re.findall(char_class, alphabet)) / len(alphabet)
            for char_class in _CHARACTER_CLASSES
        ]
        encoding = F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(sum(p**2 for p in class_probs)).alias("two_alike"),
            F.lit(sum(p**3 for p in class_probs)).alias("three_alike"),
        )
        candidates.append(F.when(~token.rlike(f"[^{re.escape(alphabet)}]"), encoding))
    return F.coalesce(*candidates)


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Compute Pearson's chi-squared over the alphabet, standardised by its exact mean and variance."""
    n = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)
    sum_of_squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda acc, symbol: acc + (n - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    chi_squared = sum_of_squares * alphabet_size / n - n
    return (chi_squared - (alphabet_size - 1)) / F.sqrt(
        2 * (alphabet_size - 1) * (1 - 1 / n)
    )


def _runs_z_score(token: Column, p_same_pair: Column, p_same_triple: Column) -> Column:
    """Compute the z-score of the character-class run count, or 0 for a single-class alphabet."""
    n = F.length(token).cast("double")
    runs = F.regexp_count(
        token, F.lit("|".join(f"{char_class}+" for char_class in _CHARACTER_CLASSES))
    )
    mean = 1 + (n - 1) * (1 - p_same_pair)
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    return F.coalesce(F.try_divide(runs - mean, F.sqrt(variance)), F.lit(0.0))


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    """Compute the z-score of the lag-1 autocorrelation of alphabet indices about their midpoint."""
    n = F.length(token)
    alphabet_size = F.length(alphabet)
    midpoint = (alphabet_size + 1) / 2

    def sum_lagged_products(indices: Column) -> Column:
        previous = F.slice(indices, 1, n - 1)
        current = F.slice(indices, 2, n - 1)
        products = F.zip_with(previous, current, lambda a, b: a * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    centred = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - midpoint
    )
    return let(centred, sum_lagged_products) / (
        (alphabet_size * alphabet_size - 1) / 12 * F.sqrt(n - 1)
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF to within 0.00015 with the logistic form of Bowling et al. (2009)."""
    return let(z, lambda x: 1 / (1 + F.exp(-1.5976 * x - 0.07056 * x**3)))
