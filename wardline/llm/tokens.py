"""Token ids of byte-level vocabularies."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# tiktoken's splitting runs out of stack on longer stretches of white space.
LONG_BLANK = re.compile(r"\s{50000}")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE vocabulary in the tokenizers library's JSON form.

    tiktoken gives the same ids several times faster. In the file, printable
    characters stand for their own byte and code points from 256 on for the
    other bytes in order; ids follow the order of merges.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def _load_tokenizer(path: str, markers: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not markers
    return tokenizer


def encode_text(path: str, text: str, markers: bool = True) -> list[int]:
    """The ids of a whole text. With ``markers``, special tokens written out in
    the text get their own id; otherwise they are plain text."""
    if len(text) >= 50000 and LONG_BLANK.search(text):
        return _load_tokenizer(path, markers).encode(text, add_special_tokens=False).ids
    encoding = load_encoding(path)
    if markers and any(marker in text for marker in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)
