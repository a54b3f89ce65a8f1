"""Helpers for building safely escaped SQL fragments.

Expressions over dozens of features are built as a single SQL string, because every ``Column``
operator is a JVM call and a few hundred of them take longer than a small query.
"""

import re
from collections.abc import Iterable

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9_ .-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Build a string literal, hex-encoding unsafe text so that it is never interpreted."""
    if _SAFE_LITERAL_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"cast(X'{value.encode().hex()}' as string)"


def double_literal(value: float) -> str:
    """Build a double literal that preserves the full precision of ``value``."""
    return f"double('{float(value)!r}')"


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions, with an explicit element type if it is empty."""
    elements = ", ".join(expressions)
    return (
        f"array({elements})" if elements else f"cast(array() as array<{element_type}>)"
    )


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array_of(map(text_literal, values), "string")


def is_finite(expression: str) -> str:
    """Build a predicate that is true for finite numbers and null for null.

    NaN fails the check because Spark orders it above infinity.
    """
    return f"abs({expression}) < double('inf')"


def inline_without_pushdown(struct: str) -> str:
    """Expand an expensive struct into columns while blocking predicate pushdown.

    Filters cannot be pushed below this single-row generator. Without it, a downstream filter
    would duplicate the expression for every field it references.
    """
    return f"inline(array({struct}))"
