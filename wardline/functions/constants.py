"""Nested literals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to an expression that Catalyst constant-folds to one literal.

    ``F.lit`` does not support maps or structs, and makes several JVM calls per list element.
    """
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )
