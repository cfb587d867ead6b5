"""Loading public tokenizer files inside tasks."""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

# The split pattern of byte-level BPE vocabularies whose ranks lie beside their .json file.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def version(path: str) -> str:
    """A digest of a tokenizer file: another vocabulary is another version."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids, without added begin, end or special tokens.

    ``.model`` files load with sentencepiece.  ``.json`` files load with
    tokenizers, unless the same vocabulary lies beside them as ``.tiktoken``
    ranks: tiktoken then gives the same ids at a fifth of the CPU time.
    Special strings inside a text become special tokens, the default of
    tokenizers.
    """
    if path.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    ranks_file = Path(path).with_suffix(".tiktoken")
    spec = json.loads(Path(path).read_text())
    if spec["normalizer"] is None and spec["pre_tokenizer"]["type"] == "ByteLevel" and ranks_file.exists():
        import tiktoken

        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks_file.read_bytes().splitlines())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        coder = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                  special_tokens=special)

        def encode(text: str) -> list[int]:
            if any(s in text for s in special):
                return coder.encode(text, allowed_special="all")
            return coder.encode_ordinary(text)

        return encode
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
