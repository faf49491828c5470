"""Locate and read tokenizer files."""

import os
from pathlib import Path


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the local file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
