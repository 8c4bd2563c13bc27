"""Byte-level and sentence-piece coders for whole texts, built from their vocabulary files."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import sentencepiece
import tiktoken

#: How byte-level tokenizers cut texts into words before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"


def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteCoder:
    """A byte-level BPE tokenizer, given as the JSON text of its file. `pieces` holds the bytes of each id."""

    def __init__(self, file: str):
        model, added = json.loads(file)["model"], json.loads(file)["added_tokens"]
        byte, special = byte_of(), {t["content"]: t["id"] for t in added}
        entries = {bytes(byte[c] for c in k): v for k, v in model["vocab"].items() if k not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        made = [model["vocab"]["".join(m)] for m in pairs]
        if made != sorted(made):
            raise ValueError("merges must come in the order of their ids")
        self.special = list(special)
        self.coder = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=entries, special_tokens=special)
        self.pieces = [b""] * (max(entries.values(), default=-1) + 1)
        for k, v in entries.items():
            self.pieces[v] = k

    def ids(self, text: str, special: bool = False) -> list[int]:
        """Token ids of a whole text; with special, the strings of special tokens become these."""
        if special and any(s in text for s in self.special):
            return self.coder.encode(text, allowed_special="all")
        return self.coder.encode_ordinary(text)


class PieceCoder:
    """A sentence-piece tokenizer, given as the bytes of its model file. `pieces` holds the bytes of each id."""

    def __init__(self, model: bytes):
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        self.pieces = [bytes([int(n[3:5], 16)]) if self.coder.is_byte(i) else n.replace(SPACE, " ").encode()
                       for i, n in enumerate(names)]

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Token ids of whole texts."""
        return self.coder.encode(texts, num_threads=1)


byte_coder = lru_cache(2)(ByteCoder)
piece_coder = lru_cache(2)(PieceCoder)


def flat(lists: list[list[int]]) -> np.ndarray:
    """Lists of ids one after the other."""
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))
