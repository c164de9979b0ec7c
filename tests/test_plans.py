"""Test the physical plans produced for tables too large to broadcast."""

import re
from datetime import date

import pytest

from tests.support.results import collect_sorted_rows
from wardline.operators.extract import build_extract
from wardline.operators.skew import MAX_BROADCAST_SETTING
from wardline.queries import deliveries, inputs, quality
from wardline.queries.settings import OUTCOME
from wardline.risk import banding, evaluation
from wardline.risk.cohort import VALIDATION
from wardline.sources.tables import (
    SourceTables,
    read_table,
    read_tables,
    create_small_dataframe,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)
        return plan

    return explain


def shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


def test_extract_shuffles_each_table_once_with_pushdown_and_column_pruning(
    spark, small_council, plan_of
):
    plan = plan_of(build_extract(SourceTables.read(spark, small_council)))
    assert shuffle_keys(plan) == ["person_id"] * 5
    assert "IsNotNull(dob)" in plan and "IsNotNull(upn)" in plan
    assert "pending" not in plan and "modified_at" not in plan


def test_bucketed_tables_are_extracted_without_shuffle(
    spark, small_council, plan_of, tmp_path
):
    for name, df in SourceTables.read(spark, small_council).by_name().items():
        df.write.bucketBy(4, "person_id").saveAsTable(name, path=f"{tmp_path}/{name}")
    bucketed = SourceTables(*map(spark.table, SourceTables._fields))
    assert shuffle_keys(plan_of(build_extract(bucketed))) == []


def test_events_partitioned_by_kind_are_pruned(spark, small_council, plan_of, tmp_path):
    events_df = read_table(spark, small_council, "care_events")
    events_df.write.partitionBy("kind").parquet(f"{tmp_path}/care_events.parquet")
    adverse_events_df = OUTCOME.events(read_table(spark, str(tmp_path), "care_events"))
    assert re.search(r"PartitionFilters: \[kind", plan_of(adverse_events_df))
    assert adverse_events_df.count() == OUTCOME.events(events_df).count()


def test_coverage_reads_only_keys(spark, small_council, plan_of):
    plan = plan_of(quality.referential_coverage(spark, small_council))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {"struct<person_id:bigint>"}


def test_file_verdicts_use_single_scan_and_no_join(spark, small_council, plan_of):
    plan = plan_of(deliveries.file_verdicts(spark, small_council))
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_events_are_aggregated_before_shuffle(spark, small_council, plan_of):
    plan = plan_of(inputs.build_feature_rows(spark, small_council))
    scan_ids = re.findall(r"\((\d+)\) Scan parquet \nOutput[^\n]*event_date", plan)
    assert len(scan_ids) == 4
    for scan_id in scan_ids:
        pre_shuffle_plan = plan.split(f"\n({scan_id}) Scan")[1].split(") Exchange")[0]
        assert "Aggregate" in pre_shuffle_plan


def test_events_below_cohort_age_are_filtered_without_shuffle_at_any_size(
    spark, small_council, plan_of, configure
):
    semi_joined_df = inputs.build_feature_rows(spark, small_council)
    assert plan_of(semi_joined_df).count("BroadcastHashJoin LeftSemi") == 4
    configure(MAX_BROADCAST_SETTING, "100")
    bloom_filtered_df = inputs.build_feature_rows(spark, small_council)
    plan = plan_of(bloom_filtered_df)
    assert "bit_or" in plan and "SortMergeJoin LeftSemi" not in plan
    assert collect_sorted_rows(semi_joined_df) == collect_sorted_rows(bloom_filtered_df)


def test_care_package_scan_pushes_down_both_date_filters(
    spark, small_council, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(inputs.build_feature_rows(spark, small_council))
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*EqualTo\(kind,care_package\).*", plan
    )
    assert (
        "LessThan(event_date" in pushed_filters
        and "LessThan(recorded_at" in pushed_filters
    )


def test_model_data_prunes_partitions_by_split_dates(spark, small_council, plan_of):
    validation_df = inputs.build_model_data(spark, small_council).rows(VALIDATION)
    assert re.search(
        r"PartitionFilters: .*as_of#\d+ >= 2023-07-01", plan_of(validation_df)
    )


def test_worklists_apply_partial_limit_before_shuffle(spark, small_council, plan_of):
    tables = read_tables(spark, small_council, "risk_scores", "address", "areas")
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(banding.build_team_worklists(*tables))
    )


def test_band_reports_prune_unused_columns(spark, plan_of):
    rows = [(n, date(2024, 1, 1), n / 20) for n in range(20)]
    banded_df = banding.with_bands(
        create_small_dataframe(spark, rows, "person_id int, as_of date, score double")
    )
    (read_schema,) = re.findall("ReadSchema: (.*)", plan_of(banded_df.select("band")))
    assert "score" not in read_schema and "person_id" not in read_schema
    assert collect_sorted_rows(banded_df.filter("band = 'High'"), "person_id") == [
        (19,)
    ]


def test_fairness_report_aggregates_per_person_before_exploding_dimensions(
    spark, plan_of
):
    monthly_rows = [
        (1, date(2024, month, 1), 0.5, month % 2, "High") for month in range(1, 13)
    ]
    banded_df = create_small_dataframe(
        spark,
        monthly_rows,
        "person_id int, as_of date, score double, label int, band string",
    )
    attributes_df = create_small_dataframe(
        spark,
        [(1, date(1949, 5, 1), "E1", "F", 3)],
        "person_id int, dob date, ethnicity string, sex string, deprivation_decile int",
    )
    report_df = evaluation.build_fairness_report(banded_df, attributes_df)
    assert (
        "Aggregate"
        in plan_of(report_df).split(") SortMergeJoin")[1].split(") Generate")[0]
    )
    assert collect_sorted_rows(
        report_df.filter("dimension = 'age_band'").drop("dimension")
    ) == [
        ("65-74", 4, 2, 4, 1.0, 0.5, 0.5, 0.5),
        ("75-84", 8, 4, 8, 1.0, 0.5, 0.5, 0.5),
    ]
