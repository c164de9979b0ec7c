"""Remove lines whose template recurs across documents, using a log-template parse tree.

As in log parsing (He et al., "Drain: an online log parsing approach with fixed depth tree", 2017),
variable tokens are masked, and each line is routed through a fixed-depth tree by its token count
and leading tokens. Only lines in the same leaf can share a template.

Log parsers merge the lines in a leaf sequentially, in arrival order. That would force a skewed leaf
onto a single task, so this module uses token frequencies instead: each line keeps the
``similarity`` fraction of its tokens that are most frequent at their positions in the leaf, and the
rest become wildcards. Lines with the same template therefore match on at least that fraction of
their tokens, regardless of row order or partitioning.

The first pass over the text emits only a hash per line. The second selects candidate lines with a
Bloom filter of the leaves that occur in enough documents, so no text is shuffled to find them.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.documents import (
    DOCUMENT_KEY,
    ROW,
    WHITESPACE_PATTERN,
    document_key,
    with_document_key,
    let,
    replace_text,
)
from wardline.operators.skew import (
    broadcast_if_small,
    salted_left_join,
    broadcast_or_salted_join,
    apply_bloom_filter,
)
from wardline.sources.scratch import materialize

WILDCARD = "<*>"

# Matches tokens that look like variable values: numbers, dates, IDs, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


class TemplateRules(NamedTuple):
    """Template mining settings, including the minimum distinct-text count for removing a template."""

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.75


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return one row for each line whose template recurs across documents.

    The columns are the document key, ``doc_id``, ``line_no`` (zero-based), ``template``,
    ``n_documents`` and ``is_first``, which flags the smallest ``doc_id`` containing the template.
    Documents with identical text count once, so exact copies and duplicate rows don't inflate the
    count. Lines are split on line feeds. Blank lines and null texts have no template.
    """
    recurring_lines, templates = _find_lines_and_templates(docs, rules)
    joined = salted_left_join(
        recurring_lines,
        templates.drop("shape").distinct(),
        ["template_hash"],
        "id_hash",
    )
    return joined.drop("template_hash")


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each document's cleaned ``row``, original ``n_lines`` and ``n_lines_dropped``.

    A document that consists mostly of recurring lines is treated as a near duplicate rather than
    a page with boilerplate. To avoid removing the entire near-duplicate group, such a document
    keeps the lines whose template occurs in it first.

    Returns one row per input row, with all input columns in ``row``. Text with no dropped lines,
    including null, is unchanged. Text with every line dropped becomes an empty string.
    """
    line_no = F.col("line_no")
    recurring_lines, _ = _find_lines_and_templates(docs, rules)
    recurring_by_doc = recurring_lines.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(line_no).alias("recurring"),
        F.collect_set(F.when(~F.col("is_first"), line_no)).alias("seen_before"),
    )
    joined = with_document_key(docs).join(
        broadcast_if_small(materialize(recurring_by_doc)), DOCUMENT_KEY, "left"
    )
    cleaned = let(
        F.split(f"{ROW}.text", "\n"), lambda lines: _clean_document(lines, docs.columns)
    )
    # The generator blocks predicate pushdown, so downstream filters don't recompute the cleaned text.
    return joined.select(F.inline(F.array(cleaned)))


def _find_lines_and_templates(
    docs: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return the recurring lines with their ``template_hash``, and the template lookup table."""
    routed = _route_lines(docs, rules)
    leaf_counts = routed.groupBy("leaf").agg(
        F.count_distinct("text_hash").alias("n_documents")
    )
    frequent_leaves = materialize(
        leaf_counts.filter(F.col("n_documents") >= rules.min_documents)
    )
    lines = materialize(
        _parse_lines(apply_bloom_filter(routed, frequent_leaves, "leaf"))
    )
    candidates = broadcast_or_salted_join(
        lines, frequent_leaves, ["leaf"], "id_hash"
    ).dropna(subset="n_documents")
    templates = _mine_templates(candidates, rules)
    line_keys = lines.drop("masked", "leaf")
    matched = broadcast_or_salted_join(
        line_keys, templates.drop("template"), ["shape"], "id_hash"
    )
    matched = materialize(matched.dropna(subset="template_hash").drop("shape"))
    per_text = matched.groupBy("template_hash", "text_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    template_counts = per_text.groupBy("template_hash").agg(
        F.count("*").alias("n_documents"), F.min("doc_id").alias("first_id")
    )
    recurring = materialize(
        template_counts.filter(F.col("n_documents") >= rules.min_documents)
    )
    with_counts = broadcast_or_salted_join(
        matched, recurring, ["template_hash"], "id_hash"
    )
    flagged = with_counts.withColumn(
        "is_first", F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    return flagged.dropna(subset="n_documents").drop("first_id"), templates


def _clean_document(lines: Column, columns: list[str]) -> Column:
    """Build a document's result struct. ``recurring`` and ``seen_before`` are null if no line recurs."""
    text = F.col(f"{ROW}.text")
    recurring_chars = F.aggregate(
        "recurring", F.lit(0), lambda acc, i: acc + F.length(lines[i])
    )
    is_near_duplicate = recurring_chars > F.length(text) / 2

    def drop_lines(drop_indices: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        cleaned_text = F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")
        return F.struct(
            replace_text(F.col(ROW), F.coalesce(cleaned_text, text), columns).alias(
                ROW
            ),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size(drop_indices), F.lit(0))
            .cast("bigint")
            .alias("n_lines_dropped"),
        )

    return let(
        F.when(is_near_duplicate, F.col("seen_before")).otherwise(F.col("recurring")),
        drop_lines,
    )


def _route_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each non-blank ``line`` with its document key, ``doc_id``, ``line_no`` and ``leaf``."""
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = docs.select(*document_key(), "doc_id", "text").select(
        *DOCUMENT_KEY, "doc_id", exploded
    )
    leaf = let(
        _tokenize_line(F.col("line")),
        lambda tokens: _leaf_hash(tokens, rules.leading_tokens),
    )
    # Emit the leaf from a generator so it is computed once, however many predicates reference it.
    return lines.withColumn("leaf", F.explode(F.array(leaf))).dropna(subset="leaf")


def _parse_lines(routed: DataFrame) -> DataFrame:
    """Replace ``line`` with its ``masked`` token string and the hash of that string, ``shape``."""
    masked = F.array_join(let(_tokenize_line(F.col("line")), _mask_line), " ")
    lines = routed.withColumn("masked", masked).drop("line")
    return lines.withColumn("shape", F.unhex(F.md5("masked")))


def _tokenize_line(line: Column) -> Column:
    return F.array_remove(
        F.split(F.regexp_replace(line, f"(?! ){WHITESPACE_PATTERN}", " "), " "), ""
    )


def _mask_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens,
        lambda token: F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _mask_line(tokens: Column) -> Column:
    """Mask variable tokens. Lines with only values, such as table rows, are data and stay unmasked."""
    has_words = F.exists(tokens, lambda token: ~token.rlike(_VARIABLE_TOKEN_PATTERN))
    return F.when(has_words, _mask_tokens(tokens)).otherwise(tokens)


def _leaf_hash(tokens: Column, leading_tokens: int) -> Column:
    """Hash the line's path through the parse tree, or return null for a blank line."""
    path_hash = F.xxhash64(
        F.size(tokens), _mask_tokens(F.slice(tokens, 1, leading_tokens))
    )
    return F.when(F.size(tokens) > 0, path_hash)


def _mine_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive a ``template`` for each ``shape`` that has enough frequent tokens to recur."""
    shape_counts = lines.groupBy("shape", "leaf", "masked").agg(
        F.count_distinct("text_hash").alias("n")
    )
    shapes = materialize(shape_counts)
    tokens = F.split("masked", " ")
    field_hashes = F.transform(tokens, lambda token, i: F.xxhash64("leaf", i, token))
    fields = shapes.select(
        "shape", "n", F.posexplode(field_hashes).alias("position", "field")
    )
    support = fields.groupBy("field").agg(F.sum("n").alias("support"))
    frequent_fields = materialize(
        support.filter(F.col("support") >= rules.min_documents)
    )
    ranked_fields = (
        broadcast_or_salted_join(fields, frequent_fields, ["field"], "shape")
        .filter(F.col("support").isNotNull())
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "position")), False).alias(
                "ranked"
            )
        )
    )
    n_constants = F.greatest(F.ceil(rules.similarity * F.size(tokens)), F.lit(1)).cast(
        "int"
    )
    min_support = F.get("ranked", n_constants - 1)["support"]
    candidates = (
        shapes.join(ranked_fields, "shape")
        .withColumn("least", min_support)
        .dropna(subset="least")
    )
    constant_positions = F.filter(
        "ranked", lambda token: token["support"] >= F.col("least")
    )["position"]
    template = let(
        tokens, lambda bound_tokens: _build_template(bound_tokens, constant_positions)
    )
    templates = candidates.select("shape", template.alias("template"))
    return materialize(
        templates.withColumn("template_hash", F.unhex(F.md5("template")))
    )


def _build_template(tokens: Column, constant_positions: Column) -> Column:
    """Join the tokens into a template string, with a wildcard at each non-constant position."""

    def index_tokens(
        positions: Column, get_token: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            positions, lambda i: F.struct(i.alias("at"), get_token(i).alias("token"))
        )

    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size(tokens) - 1), constant_positions
    )
    indexed_tokens = F.concat(
        index_tokens(constant_positions, lambda i: tokens[i]),
        index_tokens(variable_positions, lambda _: F.lit(WILDCARD)),
    )
    return F.array_join(F.sort_array(indexed_tokens)["token"], " ")
