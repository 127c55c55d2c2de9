"""Stacking extracts whose column sets differ.  Both align by name and keep duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_common_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames keeping only the columns present in all of them (first frame's order)."""
    if not dfs:
        raise ValueError("nothing to union")
    common = [c for c in dfs[0].columns if all(c in d.columns for d in dfs[1:])]
    return reduce(lambda a, b: a.unionByName(b), [d.select(*common) for d in dfs])


def union_all_columns(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames keeping every column found in any of them, padding with null."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
