"""Vocabulary file loading and the binary encoding of token ids.

Token ids are stored in a binary column as packed little-endian unsigned 32-bit integers. Spark can
hash, slice and store it directly, and ``numpy.frombuffer(ids, ID_TYPE)`` reads it without a copy.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length

Model = TypeVar("Model")

ID_TYPE = np.dtype("<u4")


def count_ids(column: str = "ids") -> Column:
    """Count the token ids in a binary column."""
    return (octet_length(column) / ID_TYPE.itemsize).cast("long")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Resolve a file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_model(
    spark: SparkSession, build: Callable[[bytes], Model], path: str
) -> Callable[[], Model]:
    """Broadcast a vocabulary file and return a getter for the model ``build`` creates from it.

    The file is read on the driver, and its size does not depend on the corpus. Each Python worker
    builds the model once and caches it across tasks.
    """
    content = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _get_or_build_model(build, content.value)


@lru_cache(maxsize=1)
def _get_or_build_model(build: Callable[[bytes], Model], content: bytes) -> Model:
    return build(content)
