"""Tokenization with a cache that avoids re-encoding most repeated text pieces, such as words.

Token ids are *packed*: one binary value of little-endian unsigned 32-bit integers per text.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from doorgrid.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    iter_text_batches,
    iter_text_chunks,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_REMEMBERED_PIECES = 690_000

_CACHE_RESET_MISS_RATIO = 8
_WORDS_PER_CALL = 512
_SEPARATOR = "`"
_PROBE_TEXTS = (
    "two  words",
    "It's 12\tO'clock,\n\nnaïve \u0301x",
    " a\r\n.\x0b.\x0c` a. b; c: d! e?! ",
)
_BLANK, _LETTER, _STOP = 1, 2, 3
_CHARACTER_CLASSES = {
    _BLANK: string.whitespace,
    _LETTER: string.ascii_letters,
    _STOP: ".,;:!?",
}
_BYTE_TO_CLASS = bytes(
    sum(
        char_class
        for char_class in _CHARACTER_CLASSES
        if chr(b) in _CHARACTER_CLASSES[char_class]
    )
    for b in range(256)
)

EncodeFn = Callable[[pa.Array], pa.BinaryArray]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that lazily builds a value once per Python worker.

    The value is cached in the worker's copy of an empty broadcast variable, so it is reused across
    the tasks of a job and released when the worker moves to another job.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_create


def encode_in_chunks(encode: EncodeFn, texts: pa.Array) -> pa.BinaryArray:
    """Encode a batch of texts. A very long text arrives in its own batch and is encoded in chunks."""
    if len(texts) != 1:
        return encode(texts)
    chunks = iter_text_chunks(to_bytes_and_offsets(texts)[0].tobytes())
    return pa.array(
        [
            b"".join(
                encode(pa.array([chunk], pa.string()))[0].as_py() for chunk in chunks
            )
        ]
    )


class TokenCache:
    """Caches the packed token ids of the first pieces seen, which tend to include the frequent ones.

    Resets once misses exceed several times its capacity, in case the text distribution has shifted.
    """

    def __init__(self):
        self._forget()

    def concatenated(
        self, pieces: pa.Array, boundaries: np.ndarray, encode: EncodeFn
    ) -> pa.Array:
        """Concatenate packed ids between adjacent boundaries, calling ``encode`` on cache misses."""
        dict_array = pieces.dictionary_encode()
        data, offsets = to_bytes_and_offsets(
            self._packed(dict_array.dictionary, encode).take(dict_array.indices)
        )
        return to_binary_array(data, offsets[boundaries])

    def _packed(
        self, unique_pieces: pa.BinaryArray, encode: EncodeFn
    ) -> pa.BinaryArray:
        """Return packed ids per piece, probing the input with cached keys so the cache needs no hash table."""
        match_indices = pc.index_in(self._known["piece"], unique_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(unique_pieces)), hit_indices, assume_unique=True
        )
        cached_chunks = self._known["ids"].filter(match_indices.is_valid()).chunks
        packed_ids = pa.concat_arrays(
            [*cached_chunks, self._learn(unique_pieces.take(miss_indices), encode)]
        )
        return packed_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _learn(self, pieces: pa.BinaryArray, encode: EncodeFn) -> pa.BinaryArray:
        if not len(pieces):
            return pieces
        ids = encode(pieces)
        self._misses += len(pieces)
        if self._misses > _CACHE_RESET_MISS_RATIO * MAX_REMEMBERED_PIECES:
            self._forget()
        if free_slots := MAX_REMEMBERED_PIECES - len(self._known):
            new_entries = pa.table({"piece": pieces, "ids": ids})
            self._known = pa.concat_tables([self._known, new_entries[:free_slots]])
        return ids

    def _forget(self) -> None:
        self._known = pa.schema(
            {"piece": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        self._misses = 0


class HuggingFaceEncoder:
    """Encodes with the ``tokenizers`` library, without special tokens, truncation or padding.

    If probe texts show that the tokenizer drops whitespace and splits punctuation from words,
    each distinct word is encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = TokenCache()
        self._separator = np.frombuffer(self._packed(_SEPARATOR), TOKEN_ID_DTYPE)
        self._by_word = (
            len(self._separator) == 1
            and not self._packed(string.whitespace)
            and self._encode_by_word(pa.array(_PROBE_TEXTS)).to_pylist()
            == [*map(self._packed, _PROBE_TEXTS)]
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if not self._by_word:
            return pa.array(
                [self._packed(text) for text in texts.to_pylist()], pa.binary()
            )
        return encode_in_chunks(self._encode_by_word, texts)

    def _encode_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode by word, splitting before ASCII whitespace and punctuation after an ASCII letter."""
        data, offsets = to_bytes_and_offsets(texts)
        char_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
        is_boundary = np.append(char_classes == _BLANK, True)
        is_boundary[1:-1] |= (char_classes[:-1] == _LETTER) & (
            char_classes[1:] == _STOP
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets)
        text_boundaries = np.searchsorted(word_offsets, offsets)
        return self._memory.concatenated(words, text_boundaries, self._encode_words)

    def _packed(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words in delimited batches, or individually if a word yields the separator token."""
        packed_ids = []
        for batch in batched(
            words.cast("string").to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            encoded = self._packed(f" {_SEPARATOR} ".join((*batch, "")))
            ends = np.flatnonzero(
                np.frombuffer(encoded, TOKEN_ID_DTYPE) == self._separator
            )
            if len(ends) == len(batch):
                starts = np.append(0, ends[:-1] + 1)
                byte_offsets = (
                    np.stack([starts, ends]) * TOKEN_ID_DTYPE.itemsize
                ).tolist()
                packed_ids += [encoded[start:end] for start, end in zip(*byte_offsets)]
            else:
                packed_ids += map(self._packed, batch)
        return pa.array(packed_ids, pa.binary())


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], HuggingFaceEncoder]:
    """Return a getter for a per-worker encoder. Only the driver needs access to the file."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(spark, partial(HuggingFaceEncoder, tokenizer_json))


def encode_batches(
    batches: Iterable[pa.RecordBatch],
    get_encoder: Callable[[], HuggingFaceEncoder],
    eos_id: int,
) -> Iterator[tuple[pa.Array, pa.BinaryArray]]:
    """Yield doc_ids and packed token ids, with ``eos_id`` appended, per slice of (doc_id, text)."""
    eos_bytes = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()
    for batch in iter_text_batches(batches):
        yield batch["doc_id"], pc.binary_join_element_wise(
            get_encoder().encode(batch["text"]), eos_bytes, b""
        )
