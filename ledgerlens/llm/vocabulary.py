"""Reading a public subword vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before encoding.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """Every piece with its rank, from ``folder`` or else the one that TOKENIZER_DIR names.

    The driver reads the file and sends its 50 thousand pieces to the tasks.
    """
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line)}
