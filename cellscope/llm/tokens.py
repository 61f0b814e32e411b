"""Byte-level BPE token ids, equal to those of the ``tokenizers`` library.

The vocabulary is read from a ``tokenizers`` JSON file and run by ``tiktoken``,
which gives the same ids several times faster. Decoding ids gives back the
exact text. The file must lie at the same path on every executor.
"""

from __future__ import annotations

import json
import os
from functools import cache

import tiktoken

VOCABULARY = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


@cache
def load(path: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary file, read once per process."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    symbols = _byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
