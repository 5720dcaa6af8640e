"""Loading a byte-level BPE vocabulary file for fast encoding inside tasks."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken
import tokenizers

#: How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as one visible letter: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE ``tokenizer.json``, once per process.

    Ids equal those of the file's own library without added special tokens;
    special tokens written out in a text become their ids there and here (encode
    with ``allowed_special="all"``).
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.cache
def _own_library(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """A text's token ids as unsigned 32-bit numbers.

    The fast encoder gives up on very long runs of white space; the vocabulary file's
    own library then encodes the text, to the same ids.
    """
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_own_library(path).encode(text, add_special_tokens=False).ids, np.uint32)
