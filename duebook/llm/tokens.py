"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from duebook.llm.tasks import (
    iter_chunk_slices,
    record_batch,
    release_memory,
    ship_library,
)
from duebook.llm.words import counts_to_offsets, encode_utf8

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
WORD_CACHE_SIZE = 500_000
# Cached words are rehashed for every chunk, so use large chunks to amortize the cost.
WORDWISE_CHUNK_BYTES = 2**23
# Keep calls small: the tokenizer uses on the order of a hundred bytes of memory per token.
BYTES_PER_ENCODE_CALL = 2**13
WORD_MARKER = "\x01"

_LOWERCASE_MASK = bytes(chr(byte) in string.ascii_lowercase for byte in range(256))
_PUNCTUATION_MASK = bytes(chr(byte) in string.punctuation for byte in range(256))


@dataclass(frozen=True)
class TokenizerConfig:
    """The path to a ``tokenizers`` definition file and the end-of-document token id.

    The file is only read on the driver. Set ``wordwise`` if the tokenizer is case-insensitive,
    drops whitespace, and always splits at whitespace and between a letter and following
    punctuation. Only distinct words are then encoded, giving the same ids several times faster.
    """

    file: str | Path
    end_id: int
    wordwise: bool = False

    @classmethod
    def standard(cls, directory: str | None = None) -> TokenizerConfig:
        """Configure the 49,408-token word-level BPE from ``directory`` or ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        return cls(path, end_id=1, wordwise=True)


def tokenize_pieces(
    documents: DataFrame, config: TokenizerConfig, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``max_tokens``.

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``,
    which is packed as little-endian unsigned 32-bit integers.

    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are kept.
    Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(config.file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        encode = encoder.encode_wordwise if config.wordwise else encoder.encode
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], WORDWISE_CHUNK_BYTES):
                ids = encode(batch["text"][chunk].fill_null("").cast(pa.string()))
                yield _cut(
                    batch["doc_id"][chunk].to_pylist(), ids, config.end_id, max_tokens
                )
                release_memory()

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.toDF("doc_id", "text").mapInArrow(
        tokenize_batches, from_arrow_schema(PIECE_SCHEMA)
    )


def _cut(
    doc_ids: list, ids: pa.ListArray, end_id: int, max_tokens: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
    pieces = []
    for doc_id, (doc_start, doc_end) in zip(doc_ids, bounds, strict=True):
        for piece_index, start in enumerate(range(doc_start, doc_end, max_tokens)):
            piece = tokens[start : min(start + max_tokens, doc_end)]
            pieces.append(
                (doc_id, piece_index, start - doc_start, len(piece), piece.tobytes())
            )
    return record_batch(list(zip(*pieces, strict=True)), PIECE_SCHEMA)


class _CachingEncoder:
    """A tokenizer wrapper with a bounded cache of token ids per word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Case affects added-token matching and whether a letter composes with a combining mark.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._delicate = "|".join(
            [r"\pM", *(re.escape(token.content.lower()) for token in added_tokens)]
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = []
        for chunk in iter_chunk_slices(texts, BYTES_PER_ENCODE_CALL):
            chunk_texts = texts[chunk].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_arrays)

    def encode_wordwise(self, texts: pa.Array) -> pa.ListArray:
        lowercased = pc.ascii_lower(texts)
        keep_original = pc.match_substring_regex(lowercased, self._delicate)
        words = pc.ascii_split_whitespace(
            pc.if_else(
                keep_original, texts, _insert_space_before_punctuation(lowercased)
            )
        )
        num_cached = len(self._words)
        # Dictionary encoding orders values by first appearance, so uncached words come last.
        dict_array = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        vocab_ids = pa.concat_arrays(
            [self._ids, *self._encode_words(dict_array.dictionary[num_cached:])]
        )
        ids_by_word = vocab_ids.take(dict_array.indices[num_cached:])
        cache_size = (
            len(vocab_ids)
            if len(vocab_ids) <= WORD_CACHE_SIZE
            else WORD_CACHE_SIZE * 3 // 4
        )
        self._words, self._ids = (
            dict_array.dictionary[:cache_size],
            vocab_ids[:cache_size],
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode words as one string to halve the cost, then split on a rare separator token."""
        (marker_ids,) = self.encode(pa.array([WORD_MARKER])).to_pylist()
        for chunk in iter_chunk_slices(words, BYTES_PER_ENCODE_CALL):
            joined = "".join(
                f"{word} {WORD_MARKER} " for word in words[chunk].to_pylist()
            )
            ids = self.encode(pa.array([joined])).values.to_numpy()
            word_ends = np.flatnonzero(np.isin(ids, marker_ids))
            if len(marker_ids) == 1 and len(word_ends) == chunk.stop - chunk.start:
                offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(
                    np.int32
                )
                yield pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))
            else:
                yield self.encode(words[chunk])


def _insert_space_before_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space wherever a letter a-z is immediately followed by punctuation."""
    encoded = encode_utf8(texts)
    data = b"".join(encoded)
    offsets = counts_to_offsets(list(map(len, encoded)))
    is_letter, is_punctuation = (
        np.frombuffer(data.translate(mask), bool)
        for mask in (_LOWERCASE_MASK, _PUNCTUATION_MASK)
    )
    insert_positions = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
    spaced = np.insert(np.frombuffer(data, np.uint8), insert_positions, ord(" "))
    offsets = (offsets + np.searchsorted(insert_positions, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the cached encoder shared by all tasks on a Python worker."""
    return _CachingEncoder(definition)
