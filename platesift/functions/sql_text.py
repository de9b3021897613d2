"""Helpers for generating SQL expressions from a word list or a schema.

These expressions have hundreds of nodes. They are built as SQL strings, which reach the JVM in one
call, whereas each ``Column`` operation would take several.

Do not wrap long expressions in bare parentheses or ``struct(...)``. Spark's parser looks ahead to
the end of those, and the time and memory cost grows rapidly with nesting depth. Function calls
such as ``boolean(...)`` and ``named_struct(...)`` are equivalent and avoid this overhead.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(text: str) -> str:
    """Return a SQL string literal, escaping dollar signs so Spark does not expand ``${name}``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return "'" + escaped.encode("utf-8", "replace").decode() + "'"


def all_of(conditions: Iterable[str]) -> str:
    return _join_balanced(list(conditions), "AND", "true")


def any_of(conditions: Iterable[str]) -> str:
    return _join_balanced(list(conditions), "OR", "false")


def _join_balanced(operands: list[str], operator: str, identity: str) -> str:
    """Join operands as a balanced tree; a chain of thousands would overflow the stack."""
    if len(operands) < 2:
        return f"boolean({operands[0]})" if operands else identity
    midpoint = len(operands) // 2
    left = _join_balanced(operands[:midpoint], operator, identity)
    right = _join_balanced(operands[midpoint:], operator, identity)
    return f"boolean({left} {operator} {right})"
