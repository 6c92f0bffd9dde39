"""Batch encoding of texts into token ids.

A byte-level tokenizer pre-tokenizes text into words and never merges across word boundaries. Since words recur in a
corpus, texts are split at guaranteed word boundaries and the token ids of each distinct fragment are cached.
"""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from placesieve.llm.tokens import split_tokens, flat_bytes

_MAX_CACHE_BYTES = 192 << 20
_BYTES_PER_CACHE_ENTRY = 120


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE_OR_NEWLINE = _build_byte_mask(b" \n")
# In UTF-8, every whitespace character starts with a control character, a space or one of these four lead bytes.
_IS_VISIBLE = ~_build_byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
_IS_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
_IS_PUNCTUATION = _build_byte_mask(string.punctuation.encode())


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` for a JSON tokenizer definition."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._remembered: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset followed by the final end."""
        data, offsets = flat_bytes(texts)
        fragments = split_tokens(data, offsets, self._safe_cuts(texts, data, offsets))
        encoded = pa.array(
            self._ids_of(fragments.vocabulary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        id_bytes, id_offsets = flat_bytes(encoded.take(fragments.codes))
        return id_bytes.view("<u4"), id_offsets[fragments.bounds] // 4

    def _safe_cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Mark safe split points: the space or newline before a word in the same text, and punctuation after a word."""
        split_mask = np.zeros(len(data), bool)
        if self._splits_words:
            split_mask[:-1] = _IS_SPACE_OR_NEWLINE.take(data[:-1]) & _IS_VISIBLE.take(
                data[1:]
            )
            split_mask[offsets[offsets > 0] - 1] = False
            split_mask[1:] |= _IS_ALPHANUMERIC.take(data[:-1]) & _IS_PUNCTUATION.take(
                data[1:]
            )
            for token in self._added_tokens:
                for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                    split_mask[offsets[text_index] : offsets[text_index + 1]] = False
        return split_mask

    def _ids_of(self, fragments: list[str]) -> list[bytes]:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        if cache_misses := [
            fragment for fragment in fragments if fragment not in self._remembered
        ]:
            encoding = self._tokenizer.encode(
                cache_misses, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, "<u4").tobytes()
            offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(cache_misses) + 1))
            ).tolist()
            self._remembered.update(
                zip(
                    cache_misses,
                    map(id_bytes.__getitem__, map(slice, offsets, offsets[1:])),
                    strict=True,
                )
            )
            self._remembered_bytes += 2 * len(id_bytes) + _BYTES_PER_CACHE_ENTRY * len(
                cache_misses
            )
        return list(map(self._remembered.__getitem__, fragments))
