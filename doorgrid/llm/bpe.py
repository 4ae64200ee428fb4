"""Byte-level BPE encoding with forced-boundary splitting, and the corresponding decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so a token boundary
between them is guaranteed. Texts are split at these boundaries and at those of the pre-tokenizer
regex. Each distinct fragment is then encoded once, independently, and the ids are concatenated.
The output matches the ``tokenizers`` library and requires no shuffle.
"""

import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from doorgrid.llm.batches import (
    SLICE_BYTES,
    WORD_END_PATTERN,
    to_binary_array,
    to_bytes_and_offsets,
    iter_row_slices,
    iter_text_batches,
)
from doorgrid.llm.documents import select_id_and_text
from doorgrid.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TokenCache,
    encode_in_chunks,
    cache_per_worker,
)

# Suffixes that the byte-level pre-tokenizer regex splits off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in a vocabulary; the rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_CHARACTER_CLASSES = {r"[^\s\p{L}\p{N}]": ".", r"\p{L}": "a", r"\p{N}": "0", r"\s": " "}
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, loaded from its JSON file.

    ``special_tokens=False`` treats the strings of added tokens as ordinary text.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(b): b for b in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(non_printable)
        }
        token_to_id = config["model"]["vocab"]
        tokens = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in token_to_id.items()
        }
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.special = added_tokens if special_tokens else {}
        id_to_bytes = {
            token_id: token
            for token, token_id in (*tokens.items(), *added_tokens.items())
        }
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)]
        )
        self.byte_ids = np.array(
            [tokens[bytes([byte])] for byte in range(256)], np.int32
        )
        self.may_join = np.zeros(1 << 16, bool)
        self.may_join[
            [a << 8 | b for token in tokens for a, b in zip(token, token[1:])]
        ] = True

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merge_rules = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merges
        ]
        left, right, self.merged_ids = np.array(merge_rules, np.int64).reshape(-1, 3).T
        creation_ranks = np.full(self.size, -1)
        ranks = np.arange(len(merges))
        creation_ranks[self.merged_ids] = ranks
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(f"{path} merges a token before the merge that makes it")
        pair_keys = left * self.size + right
        self._pairs = np.append(np.sort(pair_keys), self.size**2)
        self._ranks = np.append(np.argsort(pair_keys), _NO_MERGE).astype(np.int32)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self.size + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for every row, including duplicates.

    Null or empty text produces an empty array. Other columns are ignored. ``round_trip`` also
    decodes the ids into a ``decoded`` column in the same pass.
    """
    texts_df = select_id_and_text(docs_df, id_col, text_col)
    encode_uncached = partial(_encode_fragments, vocabulary=vocabulary)
    get_cache = cache_per_worker(docs_df.sparkSession, TokenCache)

    def encode_texts(texts: pa.Array) -> pa.BinaryArray:
        return get_cache().concatenated(
            *pre_tokenize(texts, vocabulary), encode_uncached
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            data, byte_offsets = to_bytes_and_offsets(
                encode_in_chunks(encode_texts, batch["text"])
            )
            token_offsets = (byte_offsets // TOKEN_ID_DTYPE.itemsize).astype(np.int32)
            ids = pa.ListArray.from_arrays(token_offsets, data.view(np.int32))
            decoded = {"decoded": _decode(ids, vocabulary)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = (
        f"doc_id {texts_df.dtypes[0][1]}, ids array<int>"
        + ", decoded string" * round_trip
    )
    return texts_df.mapInArrow(encode_partition, schema)


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids_col``; empty if the array is null.

    Null and unknown ids are skipped, and invalid UTF-8 becomes the replacement character.
    """

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        row_slices = iter_row_slices(
            ids.offsets.to_numpy().astype(np.int64),
            SLICE_BYTES // TOKEN_ID_DTYPE.itemsize,
        )
        return pa.concat_arrays(
            [_decode(ids[row_slice], vocabulary) for row_slice in row_slices]
        )

    return df.withColumn("decoded", decode_ids(ids_col))


def pre_tokenize(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the fragments of all texts in order, and each text's offsets into that array."""
    data, offsets = to_bytes_and_offsets(texts)
    special_spans = list(_find_special_token_spans(data.tobytes(), offsets, vocabulary))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[np.array(special_spans, np.intp)] = True
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    is_boundary[is_char_start] = _find_word_boundaries(
        data.tobytes().decode(), is_boundary[is_char_start]
    )
    is_boundary[1:-1] |= ~vocabulary.may_join[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_special_token_spans(
    data: bytes, offsets: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple]:
    present_tokens = sorted(
        (token for token in vocabulary.special if token in data), key=len
    )
    if present_tokens:
        pattern = re.compile(b"|".join(map(re.escape, reversed(present_tokens))))
        for start, end in zip(offsets, offsets[1:]):
            yield from (match.span() for match in pattern.finditer(data, start, end))


def _find_word_boundaries(text: str, is_hard_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the characters before which the pre-tokenizer regex splits.

    The regex matches runs of letters, numbers, whitespace and other characters, and never looks
    across a hard boundary. The last whitespace character before a word is split from its run, and
    is attached to that word if it is a plain space.
    """
    code_points = np.frombuffer((text + " ").encode("utf-32-le"), "<u4")
    char_classes = _classify_characters(code_points)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:] |= char_classes[1:] != char_classes[:-1]
    is_whitespace = char_classes == ord(" ")
    precedes_word = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:]
    is_boundary[:-1] |= precedes_word
    is_boundary[1:] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (code_points[positions + offset] == ord(letter))
                & ~is_hard_boundary[positions + offset]
            ]
        is_boundary[positions + 1], is_boundary[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_boundary


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify characters using ``tokenizers``, whose Unicode version may differ from Python's."""
    alphabet = np.append(np.arange(128), np.unique(code_points[code_points >= 128]))
    rules = [
        normalizers.Replace(Regex(pattern), label)
        for pattern, label in _CHARACTER_CLASSES.items()
    ]
    labels = normalizers.Sequence(rules).normalize_str("".join(map(chr, alphabet)))
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    class_lookup[alphabet] = np.frombuffer(labels.encode(), np.uint8)
    return class_lookup[code_points]


def _encode_fragments(pieces: pa.BinaryArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Encode fragments as packed token ids. Each pass applies each fragment's lowest-rank merge."""
    data, offsets = to_bytes_and_offsets(pieces)
    ids = vocabulary.byte_ids[data]
    fragment_indices = np.repeat(
        np.arange(len(pieces), dtype=np.int32), np.diff(offsets)
    )
    ranks = np.full(len(ids), _NO_MERGE, np.int32)
    is_stale = np.ones(len(ids), bool)
    finished = []
    while len(ids):
        has_next = np.append(fragment_indices[1:] == fragment_indices[:-1], False)
        ranks[is_stale] = _NO_MERGE
        positions = np.flatnonzero(is_stale & has_next)
        ranks[positions] = vocabulary.merge_ranks(ids[positions], ids[positions + 1])
        fragment_offsets = np.append(0, np.flatnonzero(~has_next) + 1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, fragment_offsets[:-1]), np.diff(fragment_offsets)
        )
        is_active = min_ranks != _NO_MERGE
        finished.append((fragment_indices[~is_active], ids[~is_active]))
        positions = _drop_overlaps(np.flatnonzero(is_active & (ranks == min_ranks)))
        ids[positions], is_active[positions + 1] = (
            vocabulary.merged_ids[ranks[positions]],
            False,
        )
        is_merged = np.zeros(len(ids), bool)
        is_merged[positions] = True
        ids = ids[is_active]
        fragment_indices = fragment_indices[is_active]
        ranks = ranks[is_active]
        is_merged = is_merged[is_active]
        is_stale = is_merged | np.roll(is_merged, -1)
    fragment_indices, ids = map(np.concatenate, zip(*finished))
    ids = ids[np.argsort(fragment_indices, kind="stable")].astype(TOKEN_ID_DTYPE)
    fragment_offsets = (
        np.append(0, np.cumsum(np.bincount(fragment_indices))) * TOKEN_ID_DTYPE.itemsize
    )
    packed = to_binary_array(ids, fragment_offsets)
    for token, token_id in vocabulary.special.items():
        packed = pc.if_else(
            pc.equal(pieces, token),
            np.array([token_id], TOKEN_ID_DTYPE).tobytes(),
            packed,
        )
    return packed


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in 'aaa'), starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    lookup_ids = np.where(
        (flat_ids >= 0) & (flat_ids < vocabulary.size), flat_ids, vocabulary.size
    )
    data, byte_offsets = to_bytes_and_offsets(vocabulary.spellings.take(lookup_ids))
    token_offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    raw_texts = to_binary_array(data, byte_offsets[token_offsets]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in raw_texts], pa.string())


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported_options))
        and not any(token[flag] for token in added_tokens for flag in unsupported_flags)
        and not any(
            WORD_END_PATTERN.search(token["content"].encode()) for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
