"""Detection of license texts and notices in documents, even when reflowed or lightly edited.

Winnowing (Schleimer et al., 2003) reduces each template to a few token trigram fingerprints, which
are stored in an inverted index. Fingerprint hits clustered around one diagonal identify a candidate
template, and a banded alignment around that diagonal determines its coverage and location. All of
this runs during the document scan, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillbook.llm.alignment import Alignment, align
from tillbook.llm.grams import GramIndex, gram_hashes, winnow
from tillbook.llm.license_templates import TEMPLATES, Template
from tillbook.llm.texts import TOKEN, map_text_blocks, tokenize

# Templates are serialized with the tasks. The full SPDX list would use about half of this limit.
MAX_TEMPLATE_CHARS = 10_000_000

_NGRAM_SIZE = 3
_MAX_WINNOW_WIDTH = 4
_GRAMS_PER_WIDTH = 12
_MIN_FINGERPRINT_SHARE = 0.1
_MATCHES_SCHEMA = (
    "array<struct<start: int, end: int, license_id: string, coverage: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    band: int = 16,
) -> DataFrame:
    """Return ``doc_id``, sorted distinct ``licenses`` and all ``matches`` for each input row.

    Each match has ``start`` and exclusive ``end`` offsets in code points, a ``license_id`` and a
    ``coverage``: the fraction of template tokens matched in order, at least ``min_coverage``.
    Matching ignores case, punctuation and layout, and allows gaps of up to ``band`` inserted or
    deleted tokens. Overlapping matches are resolved by best alignment score, then highest coverage,
    then template order.

    Null and empty texts have no matches. Ids are passed through, so they may be null or duplicated.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if (
        not templates
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"There must be templates, of {MAX_TEMPLATE_CHARS} characters at most."
        )
    scanner = _LicenseScanner(templates, min_coverage, band)
    matches = docs.select(
        "doc_id", map_text_blocks(scanner.scan, _MATCHES_SCHEMA).alias("matches")
    )
    licenses = F.array_sort(F.array_distinct("matches.license_id"))
    return matches.select("doc_id", licenses.alias("licenses"), "matches")


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        self._min_coverage = min_coverage
        self._band = band
        self._result_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
        self._license_ids = [template.license_id for template in templates]
        self._phrases = [_required_phrases(template.text) for template in templates]
        self._templates = tokenize(pa.array([template.text for template in templates]))
        if np.diff(self._templates.offsets).min() < _NGRAM_SIZE:
            raise ValueError(f"Every template needs at least {_NGRAM_SIZE} tokens.")
        fingerprints = [
            offset + _fingerprint_positions(self._templates.of_text(template_id))
            for template_id, offset in enumerate(self._templates.offsets[:-1])
        ]
        self._min_hits = _MIN_FINGERPRINT_SHARE * np.array(
            [len(fps) for fps in fingerprints]
        )
        self._index = GramIndex.of(
            self._templates, np.concatenate(fingerprints), _NGRAM_SIZE
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for doc_idx, positions, hashes in self._index.probe(tokens):
            doc_tokens = tokens.of_text(doc_idx)
            alignments = [
                (template_id, alignment)
                for template_id, diagonals in self._candidates(positions, hashes)
                for alignment in self._alignments(template_id, doc_tokens, diagonals)
            ]
            if alignments:
                matches[doc_idx] = self._report(
                    texts[doc_idx].as_py(), len(doc_tokens), alignments
                )
        return pa.array(matches, self._result_type)

    def _candidates(
        self, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the template id and sorted diagonals of each large enough cluster of hits."""
        probe_indices, template_ids, template_positions = self._index.join(hashes)
        diagonals = positions[probe_indices] - template_positions
        order = np.lexsort((diagonals, template_ids))
        template_ids = template_ids[order]
        diagonals = diagonals[order]
        breaks = (
            np.flatnonzero(
                (np.diff(template_ids) != 0) | (np.diff(diagonals) > self._band)
            )
            + 1
        )
        for start, end in pairwise([0, *breaks.tolist(), len(order)]):
            if end - start >= self._min_hits[template_ids[start]]:
                yield int(template_ids[start]), diagonals[start:end]

    def _alignments(
        self, template_id: int, doc_tokens: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[Alignment]:
        """Align a cluster. Diagonals over half a template length apart are separate occurrences."""
        template_tokens = self._templates.of_text(template_id)
        max_spread = len(template_tokens) // 2
        margin = min(self._band, len(template_tokens) // 4)
        while len(diagonals):
            end = np.searchsorted(diagonals, diagonals[0] + max_spread, "right")
            low = int(diagonals[0]) - margin
            high = int(diagonals[end - 1]) + margin
            alignment, diagonals = (
                align(template_tokens, doc_tokens, low, high),
                diagonals[end:],
            )
            if self._coverage(template_id, alignment) >= self._min_coverage and all(
                _has_phrase(alignment, phrase) for phrase in self._phrases[template_id]
            ):
                yield alignment

    def _coverage(self, template_id: int, alignment: Alignment) -> float:
        return len(alignment.template_places) / len(
            self._templates.of_text(template_id)
        )

    def _report(
        self, text: str, n_tokens: int, alignments: list[tuple[int, Alignment]]
    ) -> list[tuple]:
        """Resolve overlapping matches and convert token positions to character offsets."""
        is_covered = np.zeros(n_tokens, bool)
        selected = []
        for template_id, alignment in sorted(
            alignments, key=lambda x: (-x[1].score, -self._coverage(*x))
        ):
            first, last = alignment.text_places[0], alignment.text_places[-1]
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                selected.append(
                    (first, last, template_id, self._coverage(template_id, alignment))
                )
        boundaries = {pos for match in selected for pos in match[:2]}
        tokens = {
            pos: m for pos, m in enumerate(TOKEN.finditer(text)) if pos in boundaries
        }
        return [
            (
                tokens[first].start(),
                tokens[last].end(),
                self._license_ids[template_id],
                coverage,
            )
            for first, last, template_id, coverage in sorted(selected)
        ]


def _fingerprint_positions(tokens: np.ndarray) -> np.ndarray:
    """Return the token positions of a template's fingerprints.

    Short templates use a smaller winnowing window so that one edit cannot remove every fingerprint.
    """
    hashes = gram_hashes(tokens, _NGRAM_SIZE)
    return np.unique(
        winnow(hashes, min(1 + len(hashes) // _GRAMS_PER_WIDTH, _MAX_WINNOW_WIDTH))
    )


def _required_phrases(text: str) -> list[range]:
    """Return the token position range of each phrase enclosed in double braces."""
    offsets = np.cumsum(
        [len(TOKEN.findall(part)) for part in re.split(r"\{\{|\}\}", text)]
    )
    return [range(start, end) for start, end in zip(offsets[::2], offsets[1::2])]


def _has_phrase(alignment: Alignment, phrase: range) -> bool:
    """Return whether all tokens of the phrase are matched contiguously."""
    pairs = zip(alignment.template_places, alignment.text_places)
    offsets = [
        doc_pos - template_pos
        for template_pos, doc_pos in pairs
        if template_pos in phrase
    ]
    return len(offsets) == len(phrase) and len(set(offsets)) <= 1
