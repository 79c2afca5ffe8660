"""Text helpers for keys and program names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def suffix(c: Column | str, n: int) -> Column:
    """Last ``n`` characters; a shorter text is returned unchanged, null stays null."""
    return F.right(F.col(c) if isinstance(c, str) else c, F.lit(n))


def apply_aliases(program: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """Rewrite a program name through ``(match_kind, from_value, to_value)`` rules.

    Rules apply one after the other, in the order given. ``substring`` rules replace
    every occurrence of ``from_value``; ``whole`` rules replace a value equal to it.
    Comparison is exact (case, white space and accents count).
    """
    out = program
    for kind, old, new in rules:
        if kind == "substring":
            out = F.replace(out, F.lit(old), F.lit(new))
        elif kind == "whole":
            out = F.when(out == F.lit(old), F.lit(new)).otherwise(out)
        else:
            raise ValueError(f"unknown alias match_kind {kind!r}")
    return out
