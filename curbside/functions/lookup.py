"""Small lookup tables as CASE WHEN expressions, avoiding a join."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up `key` in `mapping`, falling back to `default`. A null key matches `None`."""
    case_expr = when(lit(False), default)
    for candidate, value in mapping.items():
        case_expr = case_expr.when(key.eqNullSafe(candidate), value)
    return case_expr.otherwise(default)
