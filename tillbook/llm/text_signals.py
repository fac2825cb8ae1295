"""Per-text counts used by the quality rules. All are exact, with no hash-based approximation."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillbook.llm.texts import counts_to_offsets, map_text_blocks, split_words, unnest

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be by at this from have not or
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de et un une du en que qui dans pour pas au sur est par avec il
    el los las y del se por con no una su para es al lo como
    """.split())

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_stop_words": "function words, in any case",
    "n_plain_words": "words of letters, with no more than ordinary punctuation around them",
    "n_capital_words": "words whose letters are all capitals",
    "n_sentence_ends": "words that end a sentence",
    "n_top_word": "occurrences of the most frequent word",
}

_SYMBOL = r"[#*$%&|<>]"
_PLAIN_WORD = r"""^[("'“‘«„¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*[)"'”’»]?[.,;:!?]?[)"'”’»]?$"""
_SENTENCE_END = r"""[^.!?][.!?][)"'”’»]?$"""


def text_signals(stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the ``SIGNALS`` for ``text``. All are 0 for a null or empty text."""
    ddl = ", ".join(f"{name} long" for name in SIGNALS)
    return map_text_blocks(partial(_compute_signals, sorted(stop_words)), ddl)


def _compute_signals(stop_words: list[str], texts: pa.Array) -> pa.StructArray:
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    vocab_ids = encoded.indices.to_numpy().astype(np.int64)
    word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(word_values)[word_offsets])

    def lookup_and_sum(vocab_values: pa.Array) -> np.ndarray:
        return sum_by_text(vocab_values.to_numpy(zero_copy_only=False)[vocab_ids])

    is_stop_word = pc.is_in(
        pc.utf8_lower(vocabulary), pa.array(stop_words, vocabulary.type)
    )
    text_word_ids = _factorize_pairs(text_indices, vocab_ids)
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, text_indices, np.bincount(text_word_ids)[text_word_ids])
    n_lines, n_distinct_lines = _count_lines(texts)
    signals = {
        "n_words": np.diff(word_offsets),
        "word_chars": lookup_and_sum(pc.utf8_length(vocabulary)),
        "n_symbols": lookup_and_sum(pc.count_substring_regex(vocabulary, _SYMBOL)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_by_text(_repeated_trigram_mask(text_word_ids)),
        "n_lines": n_lines,
        "n_stop_words": lookup_and_sum(is_stop_word),
        "n_plain_words": lookup_and_sum(
            pc.match_substring_regex(vocabulary, _PLAIN_WORD)
        ),
        "n_capital_words": lookup_and_sum(pc.utf8_is_upper(vocabulary)),
        "n_sentence_ends": lookup_and_sum(
            pc.match_substring_regex(vocabulary, _SENTENCE_END)
        ),
        "n_top_word": n_top_word,
    }
    return pa.StructArray.from_arrays(
        [signals[name] for name in SIGNALS], list(SIGNALS)
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` pair as a dense integer id."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _repeated_trigram_mask(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated trigram.

    Word ids are never shared between texts, so a trigram that spans two texts cannot repeat.
    """
    trigram_ids = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1]), word_ids[2:]
    )
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    mask = np.zeros(len(word_ids), bool)
    for offset in range(3):
        mask[starts + offset] = True
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines, text_indices = unnest(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = text_indices[has_word]
    line_ids = lines.dictionary_encode().indices.to_numpy()[has_word]
    distinct = np.unique(text_indices << 32 | line_ids) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )
