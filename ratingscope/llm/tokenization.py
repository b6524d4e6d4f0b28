"""Batch tokenization with a `tokenizers` model, encoding each distinct word only once."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratingscope.llm.arrays import (
    to_binary_column,
    to_byte_buffer,
    to_list_column,
    lengths_to_offsets,
)

_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 128

# Bytes that cannot start a whitespace character in UTF-8.
_IS_VISIBLE_START_BYTE = np.arange(256) > 0x20
_IS_VISIBLE_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def split_at_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space followed by a visible character; return parts and per-text offsets.

    The standard byte-level pre-tokenizer regex never matches across or looks past such a boundary.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces] = _IS_VISIBLE_START_BYTE[data[spaces + 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_column(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def join_splittable_parts(parts: pa.Array) -> pa.Array:
    """Concatenate consecutive parts into fewer texts where `split_at_spaces` would split them again."""
    data, offsets = to_byte_buffer(parts)
    starts = offsets[:-1]
    can_join = (data[starts] == 0x20) & (np.diff(offsets) > 1)
    can_join &= _IS_VISIBLE_START_BYTE[data.take(starts + 1, mode="clip")]
    can_join[::_WORDS_PER_CALL] = False
    return to_binary_column(data, np.append(starts[~can_join], len(data))).cast(
        pa.string()
    )


class WordCachingTokenizer:
    """Produces the same token ids as the model, treating special-token strings as ordinary text.

    Plain byte-level models encode only uncached words. Other models encode whole texts.
    """

    def __init__(self, model_json: str):
        self._model = Tokenizer.from_str(model_json)
        self._model.encode_special_tokens = True
        self._model.no_truncation()
        self._model.no_padding()
        self._parts_at_spaces = _is_plain_byte_level(json.loads(model_json))
        vocabulary = self._model.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        if not self._parts_at_spaces:
            return self._through_model(texts)
        words, offsets = split_at_spaces(texts)
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(words.take(cache_misses))]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then use byte offsets to split the token ids by word."""
        ids, _ = self._through_model(join_splittable_parts(words))
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        return to_list_column(
            ids, np.searchsorted(token_starts, to_byte_buffer(words)[1])
        )

    def _through_model(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        # Encode one text per call so the tokenizer uses only this task's core.
        for text in texts.to_pylist():
            encoded = self._model.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
            ids += encoded
            lengths.append(len(encoded))
        return np.array(ids, np.int32), lengths_to_offsets(lengths)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
