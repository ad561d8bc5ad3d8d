"""Helpers that build large expressions as SQL strings, which costs one JVM call rather than one per node."""

from __future__ import annotations

from collections.abc import Mapping


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `value` to `name` in `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct(members: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in members.items())
        + ")"
    )


def literal(text: str) -> str:
    """Return a SQL string literal. Opening braces are escaped too, to prevent `${...}` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\u007B")
        + "'"
    )
