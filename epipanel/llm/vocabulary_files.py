"""Locate and read the vocabulary files of public tokenizers."""

import os
from pathlib import Path

# The vocabulary is sent to every worker, so its size is capped. The largest public ones are a few tens of MB.
MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read ``filename`` from ``directory``, which defaults to the TOKENIZER_DIR environment variable.

    Only the machine that submits the job needs the file.
    """
    path = (
        Path(filename)
        if os.path.isabs(filename)
        else Path(directory or os.environ["TOKENIZER_DIR"], filename)
    )
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return path.read_bytes()
