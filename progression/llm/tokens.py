"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os

#: How the vocabulary's tokenizer splits text before merging bytes.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END = "<|endoftext|>"


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a vocabulary's rank file; ``folder`` defaults to ``$TOKENIZER_DIR``.

    Read once where a job is built, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoding(content: bytes):
    """The encoder of a Python worker, kept from task to task."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END: len(ranks)})


def token_ids(content: bytes, text: str) -> list[int]:
    """Ids of a text; the end-of-text marker spelt out in it counts as that token."""
    if END in text:
        return encoding(content).encode(text, allowed_special="all")
    return encoding(content).encode_ordinary(text)
