"""Byte-level word helpers shared by the text operators.

``bytes.split()`` separates at exactly the ASCII white space (space and 0x09-0x0D), so words of
UTF-8 text found on its bytes are the maximal runs of all other characters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Multiplier of the rolling window hash (an odd 64-bit constant).
STEP = np.uint64(0x9E3779B97F4A7C15)


def utf8(text: Column | str) -> Column:
    """The text's UTF-8 bytes, null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def code_points(raw: bytes) -> int:
    """Characters of UTF-8 bytes: every byte that doesn't continue a character."""
    return int(np.count_nonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))


def repeated_window_words(words: list[bytes], window: int) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the list.

    Equal windows have equal sums, so only windows whose sum repeats are compared as words.
    """
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = codes[:starts].copy()
    for k in range(1, window):
        sums *= STEP
        sums += codes[k:k + starts]
    ordered = np.sort(sums)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    suspects = np.flatnonzero(np.isin(sums, again)).tolist()
    first: dict[tuple[bytes, ...], int] = {}
    marks = np.zeros(len(words) + 1, np.int64)
    for i in suspects:
        j = first.setdefault(tuple(words[i:i + window]), i)
        if j != i:
            for start in (i, j):
                marks[start] += 1
                marks[start + window] -= 1
    return int(np.count_nonzero(np.cumsum(marks)))
