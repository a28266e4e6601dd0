"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabwright.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
    map_batches,
    select_texts,
)
from tabwright.llm.word_cache import TOKEN_DTYPE, WordCache
from tabwright.runtime.broadcasts import broadcast_checked

_TEXTS_PER_CALL = 256
_PROBE_TEXT = "  It's a  b\n\nc,d.\te \u00a0f 12x (g)!? h\u0301 \u4e2d\u6587 i \n"


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


class TextEncoder:
    """Encodes full texts without adding special tokens. Special token strings in the input are treated as plain text.

    With ``use_word_cache``, token ids are looked up per word in a ``WordCache``, which is several times faster.
    Disable it for tokenizers that do not split at the cache's word boundaries.
    """

    def __init__(self, path: str, use_word_cache: bool = True):
        self._definition = Path(path).read_text("utf-8")
        self._by_word = use_word_cache

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_by_word": self._by_word}

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so that each worker reuses one cache across a job's tasks."""
        return broadcast_checked(spark, self, len(self._definition))

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> pa.Array:
        """Return one binary value of packed token ids per text, with ``eos_id`` appended if provided."""
        ids = (
            self._cache.encode(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        return (
            ids
            if eos_id is None
            else pc.binary_join_element_wise(
                ids, np.array(eos_id, TOKEN_DTYPE).tobytes(), b""
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        cache = WordCache(self._encode_each)
        if cache.encode(pa.array([_PROBE_TEXT])) != self._encode_each([_PROBE_TEXT]):
            # ``by_word`` in this message refers to the constructor's ``use_word_cache`` argument.
            raise ValueError(
                "This tokenizer does not encode words independently; pass by_word=False"
            )
        return cache

    def _encode_each(self, texts: list[str]) -> pa.Array:
        ids = [
            encoding.ids
            for batch in itertools.batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(itertools.chain.from_iterable(ids), TOKEN_DTYPE),
            lengths_to_offsets(list(map(len, ids))),
        )


def tokenize(
    docs: DataFrame, encoder: TextEncoder, eos_id: int | None = None
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each ``text``, plus ``eos_id`` if provided. Requires no shuffle."""
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": broadcast_encoder.value.encode(batch["text"], eos_id),
                }
            )

    return map_batches(select_texts(docs), encode_batches, "doc_id bigint, ids binary")
