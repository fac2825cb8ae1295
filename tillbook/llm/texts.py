"""Word splitting and tokenization for Arrow text batches, processed in cache-sized blocks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 1 << 21

# A token is an alphanumeric sequence, or one kana or Han character, as those scripts use no spaces.
_UNSPACED = "぀-ヿ㐀-鿿"
TOKEN = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")


def iter_text_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split a batch at text boundaries into blocks of about ``BLOCK_BYTES``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, end)


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF. Its inputs are non-null, valid UTF-8."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_text_blocks(texts)]
        )

    return F.arrow_udf(apply_to_blocks, return_type)(
        F.make_valid_utf8(F.coalesce(column, F.lit("")))
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the parent list index of each."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), counts)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words and the source text index of each."""
    parts, text_indices = unnest(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(is_word), text_indices[is_word]


class Tokens(NamedTuple):
    """Flattened token hashes for a batch of texts, with the offsets that delimit each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


def tokenize(texts: pa.Array) -> Tokens:
    """Hash the case-folded ``TOKEN`` matches in the texts, processing each distinct word once."""
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    vocab_tokens = [
        (word,) if word.isascii() and word.isalnum() else TOKEN.findall(word)
        for word in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    hashes = [
        xxh3_64_intdigest(token.casefold().encode())
        for tokens in vocab_tokens
        for token in tokens
    ]
    vocab_token_counts = np.fromiter(
        map(len, vocab_tokens), np.int64, len(vocab_tokens)
    )
    vocab_ids = encoded.indices.to_numpy()
    counts = vocab_token_counts[vocab_ids]
    word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return Tokens(
        np.array(hashes, np.uint64)[
            concat_ranges(counts_to_offsets(vocab_token_counts)[vocab_ids], counts)
        ],
        counts_to_offsets(counts)[word_offsets],
    )
