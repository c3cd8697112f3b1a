"""Byte-level BPE vocabularies of texts of any length.

``tiktoken`` does the work.  Its pattern matcher gives up on white space that
runs on for a million characters, so texts with such runs are encoded by the
slower ``tokenizers`` library, which gives the same ids.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import tiktoken
import tokenizers

#: Splits text before tokens are merged; the pattern that byte-level vocabularies of this kind share.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in a row that is left to the slower library.
LONG_SPACE = 400_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


class ByteBpe:
    """The encoding of a byte-level BPE tokenizer file (JSON text), whose ids follow the order of its merges."""

    def __init__(self, spec: str):
        self.spec = spec
        content = json.loads(spec)
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [byte for byte in range(256) if byte not in shown]
        # In such files a byte that can't be shown stands as a character from U+0100 on.
        byte = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.tokens = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        self.fast = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.slow: tokenizers.Tokenizer | None = None

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """Token ids of a whole text; without ``special``, the special tokens' strings are plain text."""
        if len(text) < LONG_SPACE or not _LONG_SPACE.search(text):
            if special:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            return self.fast.encode_to_numpy(text, disallowed_special=())
        if self.slow is None:
            self.slow = tokenizers.Tokenizer.from_str(self.spec)
        self.slow.encode_special_tokens = not special
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


_LOADED: dict[int, ByteBpe] = {}


def loaded(spec: str) -> ByteBpe:
    """The vocabulary of a file's text, kept by the worker."""
    key = zlib.crc32(spec.encode())
    return _LOADED.get(key) or _LOADED.setdefault(key, ByteBpe(spec))
