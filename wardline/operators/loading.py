"""Validate and cast staged rows, applying the constraints a database would enforce on insert.

The input has the ``load_rows`` schema: ``load_seq``, ``table_name``, ``person_id`` and the
remaining values as strings in ``vals``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import parsing
from wardline.functions.constants import constant
from wardline.functions.text import first_matching_rule
from wardline.operators.ordering import with_global_row_number
from wardline.operators.shaping import (
    alias_columns,
    unpivot_entries,
    union_by_name,
    with_columns_evaluated_once,
)
from wardline.operators.skew import salted_left_join
from wardline.sources.schemas import VALUE_COLUMNS, WHOLE_POUNDS_TYPE, primary_key
from wardline.sources.scratch import materialize
from wardline.sources.tables import SourceTables

LOADED = "loaded"
REJECT_REASONS = ("bad_column", "duplicate_key", "no_person")

_ONE_PER_PERSON = tuple(
    table for table in VALUE_COLUMNS if primary_key(table) == "person_id"
)
_CHILDREN = tuple(table for table in VALUE_COLUMNS if table != "person")
_PARSED_TYPES = sorted(
    {c.type for columns in VALUE_COLUMNS.values() for c in columns} - {"string"}
)
_EXACT_MONEY = "decimal(24,4)"


def find_column_violations(staged: DataFrame) -> DataFrame:
    """Return one row per column constraint violation: 'not_null', 'too_long' or 'bad_type'.

    A row with an unknown table or the wrong number of values gets only a 'shape' violation.
    """
    violations = staged.select("load_seq", "table_name", F.inline(_violations()))
    return violations.select("load_seq", "column_name", "table_name", "rule")


def find_primary_key_violations(staged: DataFrame) -> DataFrame:
    """Return null or duplicate staged keys for the tables with one row per person."""
    return (
        staged.filter(F.col("table_name").isin(*_ONE_PER_PERSON))
        .groupBy("table_name", "person_id")
        .agg(F.count("*").alias("n_rows"), F.min("load_seq").alias("first_load_seq"))
        .filter((F.col("n_rows") > 1) | F.isnull("person_id"))
    )


def find_foreign_key_violations(staged: DataFrame, person: DataFrame) -> DataFrame:
    """Return child rows with no staged parent, flagging whether it is in the live person table."""
    parents = staged.filter(F.col("table_name") == "person")
    parent_keys = (
        union_by_name(
            [
                parents.select("person_id", F.lit(True).alias("is_staged")),
                person.select("person_id", F.lit(False).alias("is_staged")),
            ]
        )
        .groupBy("person_id")
        .agg(F.bool_or("is_staged").alias("is_staged"))
    )
    children = staged.filter(
        F.col("table_name").isin(*_CHILDREN) & F.isnotnull("person_id")
    )
    children = children.select("load_seq", "table_name", "person_id")
    return (
        salted_left_join(children, parent_keys, ["person_id"], "load_seq")
        .filter(~F.col("is_staged").eqNullSafe(True))
        .select(*children.columns, F.isnotnull("is_staged").alias("in_person_table"))
    )


def find_rounding_losses(staged: DataFrame) -> DataFrame:
    """Return staged amounts that include pence, with the stored value and the rounding loss."""
    amounts = {
        column.name: {"text": F.trim(F.get("vals", index))}
        for index, column in enumerate(VALUE_COLUMNS["arrears"])
    }
    text = F.col("text")
    raw_amount = text.try_cast(_EXACT_MONEY)
    stored_amount = text.try_cast(WHOLE_POUNDS_TYPE)
    return (
        _with_validity_flag(staged.filter(F.col("table_name") == "arrears"))
        .filter("is_sound")
        .select("load_seq", "person_id", unpivot_entries("column_name", amounts))
        .filter(text.rlike(r"\.0*+[1-9]"))
        .select(
            "load_seq",
            "column_name",
            "person_id",
            raw_amount.alias("raw_amount"),
            stored_amount.alias("stored"),
            (raw_amount - stored_amount).cast(_EXACT_MONEY).alias("lost"),
        )
    )


def validate_staged_rows(
    staged: DataFrame, existing: SourceTables | None = None
) -> DataFrame:
    """Add an ``outcome`` column: 'loaded', or the first of ``REJECT_REASONS`` that applies.

    On a key conflict, the existing row takes precedence, then the earliest valid staged row. A
    child row's parent must already exist or load in the same batch, in either order.
    """
    flagged = materialize(_with_validity_flag(staged))
    key_owners = _get_key_owners(flagged.filter("is_sound"), existing)
    key_conflict = first_matching_rule(
        {
            table: (F.col("table_name") == table)
            & (F.col(f"in_{table}") | (F.col(f"first_{table}") < F.col("load_seq")))
            for table in _ONE_PER_PERSON
        }
    )
    has_person = F.col("in_person").eqNullSafe(True) | F.isnotnull("first_person")
    reject_conditions = [~F.col("is_sound"), key_conflict.isNotNull(), ~has_person]
    outcome = F.coalesce(
        first_matching_rule(dict(zip(REJECT_REASONS, reject_conditions))), F.lit(LOADED)
    )
    return salted_left_join(flagged, key_owners, ["person_id"], "load_seq").select(
        *staged.columns, outcome.alias("outcome")
    )


def with_new_ids(validated: DataFrame, max_id: Column | int = 0) -> DataFrame:
    """Assign loaded dependents a sequential ``new_id`` in load order, starting after ``max_id``.

    The input should be materialized: only the dependents' keys are sorted, then joined back.
    """
    needs_id = (F.col("table_name") == "dependents") & (F.col("outcome") == LOADED)
    row_numbers = with_global_row_number(
        validated.filter(needs_id).select("load_seq"), ["load_seq"], "new_id"
    )
    numbered = validated.filter(needs_id).join(row_numbers, "load_seq")
    new_dependents = numbered.withColumn("new_id", F.col("new_id") + max_id)
    return union_by_name([new_dependents, validated.filter(~needs_id)])


def get_typed_rows(numbered: DataFrame, table: str) -> DataFrame:
    """Return a table's loaded rows from ``with_new_ids``, adding ``id`` and typed columns."""
    typed_columns = {
        column.name: _parse_value(F.get("vals", index), column.type)
        for index, column in enumerate(VALUE_COLUMNS[table])
    }
    loaded = numbered.filter(
        (F.col("table_name") == table) & (F.col("outcome") == LOADED)
    )
    return loaded.withColumns({"id": F.col("new_id")} | typed_columns)


def count_outcomes(validated: DataFrame) -> DataFrame:
    """Count staged, loaded and rejected rows per table, with a breakdown by reject reason."""
    outcome = F.col("outcome")
    return validated.groupBy("table_name").agg(
        F.count("*").alias("staged"),
        F.count_if(outcome == LOADED).alias("loaded"),
        F.count_if(outcome != LOADED).alias("refused"),
        *[F.count_if(outcome == reason).alias(reason) for reason in REJECT_REASONS],
    )


def to_staging_format(tables: SourceTables) -> DataFrame:
    """Union the five tables, with each row's values as a string array in staging column order."""
    return union_by_name(
        table.select(
            F.lit(name).alias("table_name"),
            F.col(primary_key(name)).alias("row_key"),
            "person_id",
            F.array(
                [F.col(column.name).cast("string") for column in VALUE_COLUMNS[name]]
            ).alias("stored_values"),
        )
        for name, table in tables.by_name().items()
    )


def _get_key_owners(valid_rows: DataFrame, existing: SourceTables | None) -> DataFrame:
    """Return, per person and table, whether a row already exists and the first ``load_seq``."""
    key_sources = [valid_rows.select("table_name", "person_id", "load_seq")]
    if existing is not None:
        key_sources += [
            existing.by_name()[table].select(
                F.lit(table).alias("table_name"), "person_id"
            )
            for table in _ONE_PER_PERSON
        ]
    aggregations = {}
    for table in _ONE_PER_PERSON:
        is_table = F.col("table_name") == table
        aggregations[f"in_{table}"] = F.bool_or(is_table & F.isnull("load_seq"))
        aggregations[f"first_{table}"] = F.min(F.when(is_table, F.col("load_seq")))
    return (
        union_by_name(key_sources)
        .groupBy("person_id")
        .agg(*alias_columns(aggregations))
    )


def _with_validity_flag(staged: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        staged, {"is_sound": F.array_size(_violations()) == 0}
    )


def _violations() -> Column:
    """Build an array of (``column_name``, ``rule``) structs, one per violation in a staged row."""
    schemas = {
        table: [c._asdict() for c in columns]
        for table, columns in VALUE_COLUMNS.items()
    }
    schema_map = constant(
        schemas, "map<string, array<struct<name string, type string, limit int>>>"
    )
    columns = F.try_element_at(schema_map, "table_name")
    key_check = _violation_struct(
        F.lit("person_id"), F.when(F.isnull("person_id"), "not_null")
    )
    value_checks = F.zip_with(
        "vals",
        columns,
        lambda text, spec: _violation_struct(spec["name"], _check_value(text, spec)),
    )
    violations = F.filter(
        F.concat(F.array(key_check), value_checks), lambda v: v["rule"].isNotNull()
    )
    shape_violation = F.array(_violation_struct(F.lit("vals"), F.lit("shape")))
    return F.when(F.array_size("vals") == F.array_size(columns), violations).otherwise(
        shape_violation
    )


def _violation_struct(column_name: Column, rule: Column) -> Column:
    return F.struct(column_name.alias("column_name"), rule.alias("rule"))


def _check_value(text: Column, column_spec: Column) -> Column:
    rule = F.when(text.isNull(), None).when(
        F.length(text) > column_spec["limit"], "too_long"
    )
    for data_type in _PARSED_TYPES:
        parse_failed = (column_spec["type"] == data_type) & _parse_value(
            text, data_type
        ).isNull()
        rule = rule.when(parse_failed, "bad_type")
    return rule


def _parse_value(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        return parsing.parse_moment(F.trim(text))
    pattern = parsing.DECIMAL if data_type == WHOLE_POUNDS_TYPE else parsing.INTEGER
    return parsing.parse(F.trim(text), pattern, data_type)
