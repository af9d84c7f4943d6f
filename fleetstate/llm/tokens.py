"""Token ids of a byte-level BPE tokenizer file, as packed little-endian 32-bit integers.

Texts are merged by a library several times as fast as the tokenizer's own, from the vocabulary in
the same file; ids are ranks there, so both give the same ids. Texts that name a special token, or hold
a very long run of white space, go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The fast library gives up on runs of about a million white-space characters.
LONG_RUN = 100_000
WHITE_SPACE = re.compile(r"\s++")
#: How byte-level BPE splits text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable stand-in character of every byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class FastTokenizer:
    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.special = [t["content"] for t in model.get("added_tokens", ())]
        to_byte = byte_characters()
        ranks = {bytes(map(to_byte.__getitem__, piece)): i
                 for piece, i in model["model"]["vocab"].items() if piece not in self.special}
        self.merge = tiktoken.Encoding("text", pat_str=PIECES, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary

    @cached_property
    def whole(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special) or len(text) >= LONG_RUN and any(
                m.end() - m.start() >= LONG_RUN for m in WHITE_SPACE.finditer(text)):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.merge(text), "<u4")


@lru_cache(maxsize=2)
def fast_tokenizer(path: str) -> FastTokenizer:
    """One tokenizer for each file and Python worker."""
    return FastTokenizer(path)
