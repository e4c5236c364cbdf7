"""Tokenization of documents into pieces no longer than a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stationlake.llm.arrays import (
    from_string_buffers,
    positions_within_groups,
    to_string_buffers,
    iter_text_blocks,
)

ID_BYTES = 4
_SHARED_WORDS_BYTES = 16 << 20
_TEXT_BLOCK_BYTES = 1 << 20
_ENCODE_BLOCK_BYTES = 64 << 10
_WORDS_PER_STRING = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_in_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded with the given ``tokenizers`` file, and ``end_id`` is appended. Documents
    longer than ``max_tokens`` are split: the first piece takes the remainder and the rest are full.
    ``piece`` is zero-based, ``ids`` holds little-endian uint32 token ids, and ``start`` is the
    piece's token offset within the document.

    A null or empty text yields only ``end_id``. Each row is a separate document, regardless of id.
    """
    texts = docs.select("doc_id", "text")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    tokenize = partial(
        _tokenize_batches, definition=definition, end_id=end_id, max_tokens=max_tokens
    )
    piece_schema = "piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(
        tokenize, f"{texts.drop('text').schema.toDDL()}, {piece_schema}"
    )


class Encoder:
    """A tokenizer that encodes each distinct word in a block once, if the output is unaffected.

    The byte-level pre-tokenizer always starts a new token at a space that precedes a visible
    character, and uses no lookbehind. Texts can therefore be split at such spaces and the parts
    concatenated in any order. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._splits = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            and not any(" " in token["content"] for token in added_tokens)
        )
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int32)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [
                *_MULTIBYTE_WHITESPACE_LEAD_BYTES,
                *(t["content"].encode()[0] for t in added_tokens),
            ]
        ] = False

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, one block of texts at a time."""
        for _, dedup_batch in iter_text_blocks(texts, _SHARED_WORDS_BYTES):
            blocks = [
                block for _, block in iter_text_blocks(dedup_batch, _TEXT_BLOCK_BYTES)
            ]
            yield from (
                self._by_words(blocks) if self._splits else map(self._whole, blocks)
            )

    def _by_words(self, blocks: list[pa.Array]) -> Iterator[pa.ListArray]:
        offsets_by_block, words = zip(*map(self._cut, blocks))
        words = pa.concat_arrays(words).dictionary_encode()
        codes = words.indices
        encoded = self._distinct_words(words.dictionary)
        for word_offsets in offsets_by_block:
            ids = encoded.take(codes[: word_offsets[-1]])
            codes = codes[word_offsets[-1] :]
            yield pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word offset (followed by the total count) and the flattened words."""
        offsets, data = to_string_buffers(texts)
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return np.searchsorted(boundaries, offsets), from_string_buffers(
            data, boundaries
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[spaces] = self._starts_word[data[spaces + 1]]
        return is_word_start

    def _distinct_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as concatenated strings, then split the token ids per word by byte offset."""
        offsets, data = to_string_buffers(words)
        joins_previous = self._word_starts(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        joins_previous[::_WORDS_PER_STRING] = False
        ids = self._whole(
            from_string_buffers(data, offsets[~joins_previous])
        ).values.to_numpy()
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        token_counts, ids = [0], [np.empty(0, np.uint32)]
        for _, block in iter_text_blocks(texts, _ENCODE_BLOCK_BYTES):
            encoded = self._tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encoded]
            token_counts.extend(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.ListArray.from_arrays(
            np.cumsum(token_counts, dtype=np.int32), np.concatenate(ids)
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, as Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition.value)
    for batch in batches:
        doc_ids = batch["doc_id"]
        for encoded in encoder.encode(batch["text"]):
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            token_counts = np.diff(offsets).astype(np.int64) + 1
            piece_counts = -(-token_counts // max_tokens)
            doc_indices = np.repeat(np.arange(len(encoded)), piece_counts)
            piece = positions_within_groups(piece_counts)
            end = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece) * max_tokens
            )
            length = np.minimum(end, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": from_string_buffers(
                        ids, ID_BYTES * np.append(0, np.cumsum(length)), pa.binary()
                    ),
                }
            )
            doc_ids = doc_ids[len(encoded) :]
