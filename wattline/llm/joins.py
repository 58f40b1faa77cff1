"""Joins of rows with a table of their keys, where a few keys can hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.storage import stored


def join_by_frequency(rows: DataFrame, table: DataFrame, keys: list[str], rows_per_key: str, common: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key.

    ``rows_per_key`` names the column of ``table`` that counts the rows of each key.  The ``common``
    most frequent keys are broadcast, so their rows stay where they are.  Any other key has at
    most one in ``common`` of all rows, which a shuffle deals out evenly.
    """
    first = F.broadcast(stored(table.orderBy(F.desc(rows_per_key), *keys).limit(common), "common-keys"))
    names = first.select(*keys)
    others = rows.join(F.broadcast(names), keys, "left_anti").join(table.join(F.broadcast(names), keys, "left_anti"), keys)
    return rows.join(first, keys).unionByName(others)
