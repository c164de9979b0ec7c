"""Command-line interface with one subcommand per ``commands`` function and one option per parameter."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from wardline import commands
from wardline.operators.extract import KeySource
from wardline.plans.delta import DeliveryError
from wardline.plans.delta_delivery import Method
from wardline.queries.catalogue import all_queries
from wardline.session import build_session

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "DATE"}
_TIMESTAMP_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_FLAG_OPTION = {"action": "store_true"}

_OPTIONS = {
    "allow_uncalibrated": _FLAG_OPTION
    | {"help": "rank people even if the model has no calibration"},
    "append_as": {
        "metavar": "NAME",
        "help": "append under this load name instead of rebuilding",
    },
    "as_of": _DATE_OPTION | {"help": "the scoring date, a first of the month"},
    "data_end": _DATE_OPTION
    | {"help": "the first day that the care events don't cover"},
    "declared_changes": _DATE_OPTION
    | {"nargs": "*", "help": "months of data or policy changes"},
    "depth": {"type": int, "help": "the depth of the boosted trees"},
    "depths": {"type": int, "nargs": "+", "help": "the tree depths to try"},
    "event_kinds": {
        "nargs": "+",
        "metavar": "KIND",
        "help": "the events that count as adverse",
    },
    "every_months": {"type": int, "help": "months between scoring dates"},
    "file": {"help": "a delivered file, or its folder of pieces"},
    "file_id": {
        "type": int,
        "help": "a number for the file; the higher wins at equal send times",
    },
    "first_date": _DATE_OPTION | {"help": "the first scoring date"},
    "first_mark": {
        "type": int,
        "help": "the version to start from if no run is logged",
    },
    "first_watermark": _TIMESTAMP_OPTION
    | {"help": "the time to start from if no run is logged"},
    "horizon_months": {
        "type": int,
        "help": "how far ahead adverse events are predicted",
    },
    "interval": {"help": "keep running, with a batch this often (such as '5 minutes')"},
    "key": {
        "type": KeySource,
        "choices": list(KeySource),
        "help": "the source of the UPN field",
    },
    "landing": {"help": "the folder in which the feed's Parquet files arrive"},
    "last_date": _DATE_OPTION | {"help": "the last scoring date"},
    "loaded_at": _TIMESTAMP_OPTION
    | {"help": "the modification time of the loaded rows; now by default"},
    "lookback_days": {
        "type": int,
        "help": "days before the watermark that are read again",
    },
    "method": {
        "choices": [method.name for method in get_args(Method)],
        "help": "how to find changes",
    },
    "min_node_share": {
        "type": float,
        "help": "the least share of the rows in a node of a tree",
    },
    "min_node_shares": {
        "type": float,
        "nargs": "+",
        "help": "the least node shares to try",
    },
    "model": {
        "help": "the folder of a saved model, or a registry for the model in service"
    },
    "n_trees": {"type": int, "help": "the number of boosted trees"},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "output": {"help": "the folder to write to"},
    "penalties": {"type": float, "nargs": "+", "help": "the logistic penalties to try"},
    "penalty": {
        "type": float,
        "help": "the logistic model's penalty on squared coefficients",
    },
    "period_date": _DATE_OPTION | {"help": "the period that the file reports"},
    "prefix": {"help": "the start of the file name, usually the organisation"},
    "read_at": _TIMESTAMP_OPTION
    | {"help": "when the tables were taken from the source system"},
    "refresh": _FLAG_OPTION | {"help": "only add or remove rows and update labels"},
    "registry": {"help": "the folder that records which model is in service"},
    "scores": {
        "help": "the output of the score command, to be checked instead of risk_scores"
    },
    "sending": {"help": "the folder of a delivered delta"},
    "sent_at": _TIMESTAMP_OPTION | {"help": "when the file was sent"},
    "signed_by": {"metavar": "NAME", "help": "who takes responsibility for the model"},
    "single_file": _FLAG_OPTION
    | {"help": "deliver one file instead of ordered pieces"},
    "store": {"help": "the folder of the feature store"},
    "tables": {"help": "the folder with the input tables, each as <name>.parquet"},
    "tag": {"help": "the format tag at the end of the file name"},
    "test_from": _DATE_OPTION | {"help": "the start of the test period"},
    "trained_to": _DATE_OPTION
    | {"help": "the last scoring date that the challenger learns from"},
    "validation_from": _DATE_OPTION | {"help": "the start of the validation period"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, or 1 if a file delivery was blocked."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    try:
        command(build_session(f"wardline {command.__name__}"), **options)
    except DeliveryError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures. Parameters without defaults become required options."""
    parser = argparse.ArgumentParser(prog="wardline")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=_get_doc_summary(command),
            description=_get_doc_summary(command),
            epilog=_format_query_list() if command is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            is_required = parameter.default is parameter.empty
            argument_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            flag = f"--{_to_kebab_case(parameter.name)}"
            subparser.add_argument(flag, **_OPTIONS[parameter.name], **argument_kwargs)
    return parser


def _format_query_list() -> str:
    return "\n".join(
        f"{name}: {_get_doc_summary(query)}" for name, query in all_queries().items()
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
