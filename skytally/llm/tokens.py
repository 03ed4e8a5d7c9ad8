"""Tokenize text with a ``tokenizers`` file, caching token ids to avoid re-encoding repeated words."""

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skytally.llm.arrays import (
    byte_strings,
    lengths_to_offsets,
    split_batches,
    text_bytes,
)
from skytally.llm.workers import Batches

_BATCH_BYTES = 8 << 20
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CHUNK = 1024

# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Latin, Greek and Cyrillic letters, none of which are combining characters.
_ALPHABETIC_CHARS = [chr(code) for code in range(0x530) if chr(code).isalpha()]
_PROBE_TEXT = (
    "It's a  test,\tof 12 345 words.\n\nThe end \n Déjà\u00a0 vu !\r\nx = (y);\nz "
)


def broadcast_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> Broadcast:
    """Broadcast the tokenizer file ``name`` from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return spark.sparkContext.broadcast(
        Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    )


def encode_documents(
    batches: Batches, definition: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(doc_ids, flat_token_ids, token_counts)`` per batch, with ``end_id`` appended to each document."""
    encoder = _get_encoder(definition)
    for batch in split_batches(batches, _BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        yield batch["doc_id"], np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1


class WordEncoder:
    """Caching encoder that matches the ``tokenizers`` output for whole texts, without adding special tokens.

    Byte-level and word-level BPE never merge across the whitespace before a word or the punctuation after it, so
    texts are split at those boundaries and the ids of frequent words are cached. Purely alphabetic words are passed
    directly to the tokenizer's model, after a character mapping equivalent to its normaliser and pre-tokeniser.
    Falls back to encoding whole texts if the tokenizer violates these assumptions on a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._word_ids = pa.array([], pa.binary())
        self._by_words = len(self._pre_tokens("a b\nc")) >= 3
        if not self._by_words:
            return
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(content.encode()[0] for content in added_tokens),
            ]
        ] = False
        char_map = {
            char: normalized
            for char in _ALPHABETIC_CHARS
            if (normalized := self._spelling_of(char))
        }
        self._spelling = str.maketrans(
            char_map | {" ": self._pre_tokens(" a")[0].removesuffix("a")}
        )
        self._plain_word = re.compile(f" ?[a{''.join(char_map)}]+")
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, char_map):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True
        probe = " ".join([_PROBE_TEXT, *added_tokens, ""])
        self._by_words = self.encode(pa.array([probe]))[0].tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets that delimit each text's ids."""
        data, offsets = text_bytes(texts)
        if not self._by_words:
            return _flatten_with_offsets(
                list(map(self._ids, _decode_utf8(byte_strings(data, offsets))))
            )
        boundaries = self._cuts(data, offsets)
        words = byte_strings(data, boundaries).dictionary_encode()
        id_bytes, id_offsets = text_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits before a space or around a newline that precedes a word, before punctuation that follows a word,
        and between texts.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        punct_positions = (
            np.flatnonzero(
                (data[2:] == ord(".")) | (data[2:] == ord(",")) | (data[2:] == ord("!"))
            )
            + 2
        )
        is_boundary[punct_positions] = self._ends_letter[
            data[punct_positions - 2], data[punct_positions - 1]
        ]
        for separator, shifts in ((" ", [0]), ("\n", [0, 1])):
            positions = np.flatnonzero(data[:-1] == ord(separator))
            positions = positions[self._begins_word[data[1:][positions]]]
            for shift in shifts:
                is_boundary[shift:][positions] = True
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as a binary value, encoding any cache misses.

        The cache never evicts, since the words seen first tend to be frequent.
        """
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        chunks = (
            new_words[start : start + _WORDS_PER_CHUNK]
            for start in range(0, len(new_words), _WORDS_PER_CHUNK)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, chunks)])
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        is_alpha = self._plain_word.fullmatch
        ids_per_word = [
            (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if is_alpha(word)
                else self._ids(word)
            )
            for word in _decode_utf8(words)
        ]
        return byte_strings(*_flatten_with_offsets(ids_per_word))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _spelling_of(self, char: str) -> str | None:
        """Return a letter's normalised, pre-tokenised form, or None if it depends on the position in the word."""
        normalized = "".join(self._pre_tokens(char))
        return (
            normalized
            if self._pre_tokens("a".join([char] * 3)) == ["a".join([normalized] * 3)]
            else None
        )


def _decode_utf8(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.to_numpy(zero_copy_only=False)
    ]


def _flatten_with_offsets(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.uint32), lengths_to_offsets(
        np.fromiter(map(len, lists), np.int64)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    """Return the worker's encoder, cached across tasks.

    Tokenizer parallelism is off by default because Spark already runs one worker per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)
