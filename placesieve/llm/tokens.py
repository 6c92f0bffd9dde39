"""Vectorized tokenization of Arrow text batches that avoids creating a Python object per token."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK, _LETTER, _MARK = range(3)
_ASCII_CLASSES = [
    _LETTER if chr(code).isalnum() else _MARK if code > 32 else _BLANK
    for code in range(128)
]
_BYTE_CLASSES = np.array(_ASCII_CLASSES + [_LETTER] * 128, np.uint8)

# UTF-8 lead byte -> byte length, for non-letter characters: Latin-1 signs, punctuation, symbols and emoji.
_MULTIBYTE_SYMBOL_LENGTHS = {0xC2: 2, 0xE2: 3, 0xF0: 4}


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` has the ``vocabulary`` entries at ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``chunk_bytes`` to bound a task's working memory."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_tokens(
    data: np.ndarray,
    offsets: np.ndarray,
    start_mask: np.ndarray,
    keep_mask: np.ndarray | None = None,
) -> TokenBatch:
    """Split between texts and before each ``start_mask`` byte, keeping tokens whose first byte is in ``keep_mask``."""
    start_mask = np.append(start_mask, True)
    start_mask[offsets] = True
    bounds = np.flatnonzero(start_mask)
    tokens = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    starts = bounds[:-1]
    if keep_mask is not None:
        token_mask = keep_mask[starts]
        tokens = tokens.filter(token_mask)
        starts = starts[token_mask]
    encoded = tokens.dictionary_encode()
    return TokenBatch(
        encoded.dictionary, encoded.indices.to_numpy(), starts.searchsorted(offsets)
    )


def tokenize_texts(texts: pa.Array) -> TokenBatch:
    """Split texts into alphanumeric runs, including internal apostrophes, and single-character symbol tokens."""
    data, offsets = flat_bytes(
        pc.replace_substring(texts, "\N{RIGHT SINGLE QUOTATION MARK}", "'")
    )
    byte_classes = _BYTE_CLASSES.take(data)
    start_mask = byte_classes == _MARK
    for lead_byte, length in _MULTIBYTE_SYMBOL_LENGTHS.items():
        symbol_starts = np.flatnonzero(data == lead_byte)
        start_mask[symbol_starts] = True
        byte_classes[symbol_starts[:, None] + np.arange(length)] = _MARK
    apostrophes = np.setdiff1d(
        np.flatnonzero(data == ord("'")), np.append(offsets, offsets - 1)
    )
    apostrophes = apostrophes[
        (byte_classes[apostrophes - 1] == _LETTER)
        & (byte_classes[apostrophes + 1] == _LETTER)
    ]
    byte_classes[apostrophes], start_mask[apostrophes] = _LETTER, False
    start_mask[1:] |= byte_classes[1:] != byte_classes[:-1]
    return split_tokens(data, offsets, start_mask, byte_classes != _BLANK)
