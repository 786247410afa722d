"""Lookup joins with a selectable physical strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Join strategy name -> Spark join hint.
STRATEGY_HINTS: dict[str, str | None] = {
    "auto": None,
    "broadcast": "broadcast",
    "merge": "merge",
    "shuffle_hash": "shuffle_hash",
    "nested_loop": "shuffle_replicate_nl",
}

def lookup_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
                strategy: str = "auto") -> DataFrame:
    """Join `left` to a lookup table with the requested physical strategy.

    'auto' lets Spark choose by the right side's size. 'broadcast', 'merge', 'shuffle_hash' and
    'nested_loop' request broadcast hash, sort-merge, shuffled hash and replicated nested-loop joins,
    at any size; ask for 'broadcast' or 'nested_loop', which copy the right side to every task, only
    for fixed lookups such as the police stations. Unknown names are rejected rather than ignored.
    """
    if strategy not in STRATEGY_HINTS:
        raise ValueError(f"unknown join strategy {strategy!r}; choose from {sorted(STRATEGY_HINTS)}")
    hint = STRATEGY_HINTS[strategy]
    if hint is not None:
        right = right.hint(hint)
    return left.join(right, on, how)
