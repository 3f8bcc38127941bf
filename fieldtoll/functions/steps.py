"""Let bindings for intermediate values within a single SQL expression."""

from __future__ import annotations

from collections.abc import Mapping


def bind_steps(steps: Mapping[str, str], result: str) -> str:
    """Evaluate each step once, then return `result`. Steps can reference earlier steps by name.

    Unlike columns, these bindings are not evaluated for rows that skip the expression, and the
    optimizer never inlines them.
    """
    for name, value in reversed(steps.items()):
        result = f"element_at(transform(array({value}), {name} -> {result}), 1)"
    return result
