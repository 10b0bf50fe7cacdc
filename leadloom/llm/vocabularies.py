"""Read vocabulary files for public tokenizers."""

import os
from pathlib import Path

from leadloom.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a local file as bytes, defaulting to ``default_name`` in ``TOKENIZER_DIR``.

    The contents are serialized with the tasks, so executors do not need a copy of the file.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise InputError(
                f"give the path of {default_name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{default_name}"
    return Path(path).read_bytes()
