"""Read tokenizer files on the driver and broadcast them to executors."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, **extra_attrs: object
) -> Broadcast:
    """Broadcast a `tokenizers` .json or SentencePiece .model file, with any `extra_attrs` as attributes.

    Each Python worker reuses one copy of the broadcast value, so mutations persist across its tasks.
    """
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"Expected a .json or .model tokenizer, not {path}")
    shared = SimpleNamespace(
        suffix=file.suffix, content=file.read_bytes(), tokenizer=None, **extra_attrs
    )
    return spark.sparkContext.broadcast(shared)


def worker_tokenizer(shared: SimpleNamespace) -> Tokenizer | SentencePieceProcessor:
    """Return the broadcast tokenizer, loaded once per worker, single-threaded and without truncation or padding."""
    if shared.tokenizer is None:
        if shared.suffix == ".model":
            shared.tokenizer = SentencePieceProcessor(
                model_proto=shared.content, num_threads=1
            )
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            shared.tokenizer = Tokenizer.from_buffer(shared.content)
            shared.tokenizer.no_truncation()
            shared.tokenizer.no_padding()
    return shared.tokenizer


def vocabulary_words(path: str) -> list[str]:
    """Return the lowercased whole words of a byte-level BPE vocabulary, roughly from most to least frequent."""
    tokenizer = Tokenizer.from_file(path)
    tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )
    return list(
        dict.fromkeys(
            token[1:].lower()
            for token in tokens
            if token[:1] == " " and token[1:].isalpha()
        )
    )
