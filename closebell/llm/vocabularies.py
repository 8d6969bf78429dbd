"""Load vocabulary files for public tokenizers."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCAB_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_token_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file, or from the default one in ``TOKENIZER_DIR``."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    lines = (
        Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCAB_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def load_word_pieces(path: str | None = None) -> list[bytes]:
    """Load a vocabulary's pieces, marking word-initial pieces with a leading space.

    Accepts a ``.tiktoken`` file, or a ``.txt`` file with one piece per line, where a ``##`` prefix
    marks a continuation piece.
    """
    if path is None or not str(path).endswith(".txt"):
        return list(load_token_ranks(path))
    pieces = Path(path).read_bytes().split()
    return [piece[2:] if piece.startswith(b"##") else b" " + piece for piece in pieces]
