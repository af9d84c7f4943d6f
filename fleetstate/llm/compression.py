"""Quality rules from compression: reject text that compresses far better or worse than prose.

A text's ratio is its UTF-8 size over its zstandard size. Repetitive text has a high ratio and
random or encoded text a low one. Short texts compress less than long ones, so each length class
has its own band of accepted ratios. The same test runs on chunks that cover the whole text: it is
also rejected if more than ``MAX_BAD_CHUNKS`` of its bytes lie in chunks outside their band, which
finds a repetitive or encoded stretch that the whole text's ratio hides. Small chunks show short
stretches of noise, large ones repeats that lie further apart.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetstate.llm.batches import small_batches
from fleetstate.llm.words import code_points, repeated_window_words, utf8

#: (largest size in bytes, lowest ratio, highest ratio) of whole texts, by length class. The upper
#: limits lie about a tenth above what prose of that length reaches at this compression level. The
#: lower limits lie between random words of letters and digits and prose. Both ratios rise fast with
#: the length of a short text, so short texts have narrow classes.
BANDS = (
    (112, 1.00, 1.90), (128, 1.01, 1.90), (144, 1.04, 1.90), (160, 1.06, 1.90), (192, 1.09, 1.90),
    (224, 1.13, 1.90), (256, 1.165, 1.90), (384, 1.19, 2.00), (512, 1.26, 2.00), (768, 1.34, 2.15),
    (1024, 1.41, 2.15), (2048, 1.47, 2.30),
    (4096, 1.50, 2.40), (8192, 1.60, 2.50), (16384, 1.65, 2.60), (32768, 1.70, 2.70),
    (float("inf"), 1.70, 2.90),
)
#: (size in bytes, lowest ratio, highest ratio) of chunks. Each size is tested by itself.
CHUNKS = ((512, 1.32, 2.40), (1024, 1.52, 2.80), (4096, 1.60, 2.45))
MAX_BAD_CHUNKS = 0.3
LEVEL = 3
#: Base rules: fewest words, and the largest share (%) of words in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 20, 30, 8
SYMBOLS = b"#*$%&|<>"

RESULT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("kept", pa.bool_()), ("ratio", pa.float64()), ("bad_chunk_share", pa.float64()),
])


def in_band(size: int, ratio: float) -> bool:
    """Whether a whole text of so many bytes has an accepted ratio."""
    low, high = next((low, high) for most, low, high in BANDS if size <= most)
    return low <= ratio <= high


def _duplicate_lines(raw: bytes) -> int:
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def bad_share(raw: bytes, packer: zstandard.ZstdCompressor, size: int, low: float,
              high: float) -> float:
    """Share of the text in chunks outside the band; 0 if the text is smaller than a chunk.

    The last chunk is the text's end, and counts with the bytes that no other chunk covers.
    """
    if len(raw) < size:
        return 0.0
    bad = 0
    for start in range(0, len(raw), size):
        end = min(start + size, len(raw))
        if not low <= size / len(packer.compress(raw[end - size:end])) <= high:
            bad += end - start
    return bad / len(raw)


def measure(raw: bytes, packer: zstandard.ZstdCompressor) -> dict:
    """Counts and verdicts of one text, as a row of ``RESULT``."""
    words = raw.split()
    n, repeated = len(words), repeated_window_words(words, WINDOW)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    ratio = len(raw) / len(packer.compress(raw)) if raw else 0.0
    share = max(bad_share(raw, packer, *chunks) for chunks in CHUNKS)
    return {
        "n_words": n, "word_chars": code_points(b"".join(words)),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": _duplicate_lines(raw), "n_repeat_words": repeated, "base_failed": failed,
        "kept": not failed and in_band(len(raw), ratio) and share <= MAX_BAD_CHUNKS,
        "ratio": ratio, "bad_chunk_share": share,
    }


@F.arrow_udf(from_arrow_type(RESULT))
def quality(raw: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=LEVEL)
    return pa.array([measure(x.as_py(), packer) for x in raw], RESULT)


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the counts, and whether the rules keep the text.

    Null texts count as empty; texts under ``MIN_WORDS`` words fail. Repeated rows and null ids
    are judged like any other, and further columns of ``docs`` are not read.
    """
    small_batches(docs.sparkSession)
    return docs.select(F.col(id_column), quality(utf8(text_column)).alias("q")) \
        .select(id_column, "q.*")
