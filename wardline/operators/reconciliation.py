"""Control totals and reconciliation checks that source equals extracted plus rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.aggregates import total
from wardline.functions.personal import MONEY_TOTAL_TYPE, money
from wardline.operators.shaping import unpivot_entries, union_by_name
from wardline.sources.tables import SourceTables

# Maps each reconciled measure to its column in ``file_checks.file_totals``.
_FILE_MEASURES = {
    "persons": "extracted",
    "debt": "arrears_total",
    "credit": "credit_total",
    "dependents": "dependents_total",
}


def row_counts(sources: SourceTables) -> DataFrame:
    """Return the row count of each source table."""
    return union_by_name(
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, table in sources.by_name().items()
    )


def control_totals(
    person: DataFrame, arrears: DataFrame, dependents: DataFrame
) -> DataFrame:
    """Return a single row of source control totals.

    Expected and rejected counts depend only on date of birth, so they always balance and cannot
    detect people dropped for a missing UPN. Use ``reconcile`` for that.
    """
    table_totals = [
        person.agg(F.count("*").alias("persons"), F.count("dob").alias("with_dob")),
        arrears.agg(F.sum("debt").alias("debt"), F.sum("credit").alias("credit")),
        dependents.agg(F.count("*").alias("dependents")),
    ]
    return union_by_name(table_totals).agg(
        F.max("persons").alias("persons_in_source"),
        F.max("with_dob").alias("persons_expected_in_extract"),
        (F.max("persons") - F.max("with_dob")).alias("persons_rejected"),
        money(F.max("debt")).alias("total_arrears_source"),
        money(F.max("credit")).alias("total_credit_source"),
        F.max("dependents").alias("total_dependents_source"),
    )


def reconcile(
    sources: SourceTables, rejects: DataFrame, file_totals: DataFrame
) -> DataFrame:
    """Compare each measure's source total with its extracted and rejected totals.

    The three are computed independently, so an orphaned child row shows up as an imbalance.
    """
    dependent_counts = sources.dependents.groupBy("person_id").agg(
        F.count("*").alias("dependents")
    )
    measures = union_by_name(
        [
            sources.person.select("person_id", F.lit(1).alias("persons")),
            sources.arrears.select("person_id", "debt", "credit"),
            dependent_counts,
        ]
    )
    rejected = rejects.select("person_id", F.lit(True).alias("is_rejected"))
    totals = measures.join(rejected, "person_id", "left").agg(
        *[total(name).alias(name) for name in _FILE_MEASURES],
        *[
            total(F.when(F.col("is_rejected"), F.col(name))).alias(f"rejected_{name}")
            for name in _FILE_MEASURES
        ],
    )
    source_measures = {
        name: {
            "source_total": F.col(name).cast(MONEY_TOTAL_TYPE),
            "rejected_total": F.col(f"rejected_{name}").cast(MONEY_TOTAL_TYPE),
        }
        for name in _FILE_MEASURES
    }
    extract_measures = {
        name: {"extracted_total": F.col(column).cast(MONEY_TOTAL_TYPE)}
        for name, column in _FILE_MEASURES.items()
    }
    output_total = F.col("extracted_total") + F.col("rejected_total")
    return (
        totals.select(unpivot_entries("measure", source_measures))
        .join(
            file_totals.select(unpivot_entries("measure", extract_measures)), "measure"
        )
        .select("measure", "source_total", "extracted_total", "rejected_total")
        .withColumn("balanced", F.col("source_total") == output_total)
    )
