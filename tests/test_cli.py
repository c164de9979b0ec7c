"""End-to-end tests for every CLI command, chained as a scheduler would run them."""

import shutil
from pathlib import Path

import pytest

from wardline.cli import main
from wardline.plans.receive import Receiver
from wardline.queries.catalogue import all_queries

pytestmark = pytest.mark.usefixtures("spark")

FILE_OPTIONS = {"prefix": "Town", "period_date": "2025-12-31"}
DATES = {
    "first_date": "2021-01-01",
    "last_date": "2026-01-01",
    "data_end": "2026-01-01",
}
PERIODS = {"validation_from": "2023-07-01", "test_from": "2024-07-01"}


def run(command: str, *flags: str, **options) -> int:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *flags, *option_args])


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_load_then_extract_then_receive(spark, small_council, tmp_path):
    load_dir = tmp_path / "loaded"
    extract_dir = tmp_path / "sent"
    receive_dir = tmp_path / "received"
    assert run("load", tables=small_council, output=load_dir) == 0
    assert run("load", tables=small_council, output=load_dir, append_as="again") == 0
    assert (
        run(
            "extract",
            "--single-file",
            tables=load_dir,
            output=extract_dir,
            key="person_id",
            **FILE_OPTIONS,
        )
        == 0
    )
    extract_file = extract_dir / "delivered" / "Town_31122025_V3.csv"
    metadata = {
        "file_id": 1,
        "period_date": "2025-12-31",
        "sent_at": "2026-01-01T06:00",
    }
    assert run("receive", file=extract_file, output=receive_dir, **metadata) == 0
    n_rows = Receiver(spark, str(receive_dir)).received.read().count()
    assert n_rows == extract_file.read_bytes().count(b"\n") - 1 > 0


def test_withheld_extract_returns_nonzero_exit_code(awkward, tmp_path, capsys):
    assert run("extract", tables=awkward, output=tmp_path, **FILE_OPTIONS) == 1
    assert "held back" in capsys.readouterr().err


def test_model_lifecycle_from_tuning_to_monitoring(small_council, tmp_path, capsys):
    store_options = {"store": tmp_path / "store"}
    scores_dir = tmp_path / "scoring"
    input_options = store_options | {"tables": small_council}
    validation_options = {"validation_from": "2023-07-01"}

    def run_and_capture(command, *flags, **options):
        assert run(command, *flags, **options) == 0
        return capsys.readouterr().out

    run_and_capture("features", **input_options, **DATES)
    run_and_capture("features", "--refresh", **input_options, **DATES)
    assert "depth 2" in run_and_capture(
        "tune",
        **store_options,
        **validation_options,
        penalties=0.1,
        depths=2,
        n_trees=3,
    )
    train_options = (
        input_options
        | PERIODS
        | {"output": tmp_path / "training", "penalty": 0.1, "depth": 2}
    )
    model_dir = Path(run_and_capture("train", **train_options).splitlines()[-1])
    original_model_files = read_folder_contents(model_dir)
    with pytest.raises(FileExistsError):
        run("train", **train_options)

    registry_dir = tmp_path / "registry"
    run_and_capture(
        "sign-off", model=model_dir, registry=registry_dir, signed_by="The director"
    )
    run_and_capture(
        "score",
        tables=small_council,
        model=registry_dir,
        output=scores_dir,
        as_of="2025-01-01",
    )
    challenge_options = {
        "model": model_dir,
        "trained_to": "2023-07-01",
        "test_from": "2024-07-01",
    }
    challenge_options |= {"output": tmp_path / "challenge"}
    assert "in_service" in run_and_capture(
        "challenge", **input_options, **challenge_options
    )
    for options, n_months in [({"scores": scores_dir}, 1), ({}, 3)]:
        stdout = run_and_capture(
            "monitor",
            **input_options,
            **validation_options,
            **options,
            output=tmp_path / "monitoring",
        )
        assert stdout.count("schedule") == n_months
    assert read_folder_contents(model_dir) == original_model_files


def test_stratify_handles_edge_case_tables(awkward, tmp_path, capsys):
    options = DATES | PERIODS | {"tables": awkward, "output": tmp_path}
    assert run("stratify", "--allow-uncalibrated", **options) == 0
    assert "scoring" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "options", "result"),
    [
        ("extract-delta", FILE_OPTIONS, "delivered"),
        ("merge-changes", {"key": "person_id"}, "commits"),
        ("changes-by-version", {}, "deltas"),
        (
            "changes-by-time",
            {"first_watermark": "2025-12-25", "read_at": "2026-01-01"},
            "deltas",
        ),
        ("changes-by-snapshot", {}, "deltas"),
        ("match", {}, "residents"),
        ("query", {"name": "postcode_format"}, "_SUCCESS"),
    ],
)
def test_batch_commands_write_output(small_council, tmp_path, command, options, result):
    assert run(command, tables=small_council, output=tmp_path / "out", **options) == 0
    assert (tmp_path / "out" / result).exists()


@pytest.mark.parametrize(
    ("command", "feed", "needs_tables", "result"),
    [
        ("stream-extract", "change_log", True, "extract"),
        ("stream-deliveries", "file_lines", False, "received"),
        ("stream-event-counts", "care_events", False, "counts"),
        ("stream-outcomes", "care_events", True, "outcomes"),
    ],
)
def test_streaming_commands_process_landing_files(
    small_council, tmp_path, command, feed, needs_tables, result
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    shutil.copy(f"{small_council}/{feed}.parquet", landing_dir)
    options = {"tables": small_council} if needs_tables else {}
    assert run(command, landing=landing_dir, output=output_dir, **options) == 0
    assert list((output_dir / result / "commits").glob("*.json"))


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
