"""Helpers for writing Spark SQL expression text.

Wide, column-generated expressions are written as SQL text and parsed once by
Spark (one JVM call per expression) instead of being assembled from many small
Column calls, each of which is a round trip from Python to the JVM.
"""

from __future__ import annotations

import math


def string_literal(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """A Spark SQL double literal that parses back to exactly ``value``."""
    if math.isnan(value):
        return "double('NaN')"
    if math.isinf(value):
        return "double('Infinity')" if value > 0 else "double('-Infinity')"
    return f"({float(value)!r}D)"


def quoted(name: str) -> str:
    """A column name as a back-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"
