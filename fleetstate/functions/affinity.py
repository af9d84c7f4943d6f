"""Worker affinity lists: stored as comma-separated text, used as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def affinity_list(text: Column) -> Column:
    """Split stored text at every comma, in order, dropping empty items and trimming nothing.

    Null or '' gives an empty list; 'a,,b' gives ['a', 'b'].
    """
    parts = F.split(F.coalesce(text, F.lit("")), ",", -1)
    return F.filter(parts, lambda x: F.length(x) > 0)


def affinity_text(items: Column) -> Column:
    """Join a list back to stored text with ','; an empty or null list gives ''."""
    return F.coalesce(F.array_join(items, ","), F.lit(""))
