"""Detect license notices anywhere in a text, using MinHash LSH retrieval and exact containment checks.

A template matches if a span of at most 1.5 times its length contains enough of its shingles. Texts
are split into sliding windows with 50% overlap, each at least twice as long as such a span, so that some
window contains the whole span. This gives a lower bound on that window's Jaccard similarity with the
template, from which the number of LSH bands is derived. Templates that collide with a window in any
band are then verified exactly.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gazeframe.llm.batches import lengths_to_offsets, with_arrow_columns
from gazeframe.llm.columns import text_or_empty
from gazeframe.llm.license_templates import TEMPLATES, LicenseTemplate
from gazeframe.llm.words import (
    ALPHANUMERIC,
    byte_spans_to_char_spans,
    hash_shingles,
    split_words,
)

_MAX_SPAN_RATIO = 1.5
_SEED = 20240229


@dataclass(frozen=True)
class MatchRules:
    """Template matching thresholds and LSH settings, including the maximum false-negative probability."""

    shingle_words: int = 3
    min_containment: float = 0.8
    rows_per_band: int = 2
    max_miss_probability: float = 1e-4

    def n_bands(self, jaccard: float) -> int:
        """Return the minimum number of bands that meets ``max_miss_probability`` at this Jaccard similarity."""
        return math.ceil(
            math.log(self.max_miss_probability)
            / math.log1p(-(jaccard**self.rows_per_band))
        )


class Match(NamedTuple):
    """A template match covering the shingle range ``[first, stop)`` of a text."""

    containment: float
    first: int
    stop: int
    template: int


class _CompiledTemplate(NamedTuple):
    """A template's distinct shingles, required overlap, maximum span length (``stretch``) and opening shingle."""

    shingles: np.ndarray
    n_needed: int
    stretch: int
    opening: int

    @property
    def window(self) -> int:
        return 2 ** math.ceil(math.log2(2 * self.stretch))

    @property
    def least_jaccard(self) -> float:
        return self.n_needed / (self.window + len(self.shingles) - self.n_needed)


class LshBandIndex:
    """MinHash LSH index of the templates that share a window size."""

    def __init__(
        self, window: int, patterns: dict[int, _CompiledTemplate], rules: MatchRules
    ):
        self.window = window
        self.n_needed = min(pattern.n_needed for pattern in patterns.values())
        self.n_bands = rules.n_bands(
            min(pattern.least_jaccard for pattern in patterns.values())
        )
        shape = (2, rules.rows_per_band, self.n_bands)
        self._multipliers = np.random.default_rng(_SEED).integers(
            0, 2**64, shape, np.uint64
        ) | np.uint64(1)
        self._buckets: dict[int, list[int]] = {}
        for template_id, pattern in patterns.items():
            for key in self._band_keys(pattern.shingles):
                self._buckets.setdefault(key, []).append(template_id)

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        hashes = shingles.view(np.uint64)[:, None, None] * self._multipliers[0]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * self._multipliers[1]
        return hashes.min(axis=0).sum(axis=0).tolist()

    def retrieve(self, shingles: np.ndarray) -> set[int]:
        """Return the ids of the templates that collide with a window's shingles in at least one band."""
        shared_keys = self._buckets.keys() & self._band_keys(shingles)
        return {
            template_id for key in shared_keys for template_id in self._buckets[key]
        }


def _find_best_span(
    shingles: np.ndarray, pattern: _CompiledTemplate
) -> tuple[int, int, int]:
    """Return ``(count, start, stop)`` for the span of allowed length with the most distinct template shingles."""
    positions = np.flatnonzero(np.isin(shingles, pattern.shingles)).tolist()
    values = shingles[positions].tolist()
    span_counts, left, best = Counter(), 0, (0, 0, 0)
    for position, value in zip(positions, values, strict=True):
        span_counts[value] += 1
        while (
            position - positions[left] >= pattern.stretch
            or span_counts[values[left]] > 1
        ):
            span_counts[values[left]] -= 1
            if not span_counts[values[left]]:
                del span_counts[values[left]]
            left += 1
        # Also extend the best span over adjacent repeats, as a template may end with shingles it already contains.
        if (
            len(span_counts) > best[0]
            or (len(span_counts), positions[left], position) == best
        ):
            best = (len(span_counts), positions[left], position + 1)
    return best


def _find_occurrences(
    shingles: np.ndarray, pattern: _CompiledTemplate
) -> list[tuple[int, int, int]]:
    """Return the spans that meet a template's containment threshold.

    Consecutive notices are split at the template's opening shingle, so that no span joins the end of one to the
    start of the next. If no segment meets the threshold, fall back to the best span in the unsplit input.
    """
    best_span = _find_best_span(shingles, pattern)
    if best_span[0] < pattern.n_needed:
        return []
    occurrences = []
    for start, end in pairwise(
        [0, *np.flatnonzero(shingles == pattern.opening).tolist(), len(shingles)]
    ):
        n_found, first, stop = _find_best_span(shingles[start:end], pattern)
        if n_found >= pattern.n_needed:
            occurrences.append((n_found, start + first, start + stop))
    return occurrences or [best_span]


class TemplateMatcher:
    """Retrieves candidate templates and verifies them against the hashed shingles of one text at a time."""

    def __init__(self, templates: Sequence[LicenseTemplate], rules: MatchRules):
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        if (np.diff(words.bounds) < rules.shingle_words).any():
            raise ValueError(
                f"every template needs at least {rules.shingle_words} words"
            )
        self.all_shingles, offsets = hash_shingles(words, rules.shingle_words)
        self._patterns = []
        for start, stop in zip(offsets, offsets[1:]):
            distinct_shingles = np.unique(self.all_shingles[start:stop])
            min_overlap = math.ceil(
                rules.min_containment * len(distinct_shingles) - 1e-9
            )
            max_span = math.ceil(_MAX_SPAN_RATIO * (stop - start))
            self._patterns.append(
                _CompiledTemplate(
                    distinct_shingles, min_overlap, max_span, self.all_shingles[start]
                )
            )
        self.indexes = [
            LshBandIndex(
                window,
                {i: p for i, p in enumerate(self._patterns) if p.window == window},
                rules,
            )
            for window in sorted({pattern.window for pattern in self._patterns})
        ]

    def _verified(
        self, shingles: np.ndarray, is_template_shingle: np.ndarray
    ) -> Iterator[Match]:
        cumulative_hits = lengths_to_offsets(is_template_shingle)
        for index in self.indexes:
            starts = np.arange(0, len(shingles), index.window // 2)
            window_hits = (
                cumulative_hits[np.minimum(starts + index.window, len(shingles))]
                - cumulative_hits[starts]
            )
            # Skip the LSH lookup for windows with too few template shingles to pass the exact check.
            for start in starts[window_hits >= index.n_needed].tolist():
                window = shingles[start : start + index.window]
                for template_id in index.retrieve(window):
                    pattern = self._patterns[template_id]
                    for n_found, first, stop in _find_occurrences(window, pattern):
                        yield Match(
                            n_found / len(pattern.shingles),
                            start + first,
                            start + stop,
                            template_id,
                        )

    def _evidence(self, match: Match) -> int:
        """Score a match as the number of template shingles found minus the number missing."""
        return round(
            (2 * match.containment - 1) * len(self._patterns[match.template].shingles)
        )

    def find(
        self, shingles: np.ndarray, is_template_shingle: np.ndarray
    ) -> list[Match]:
        """Return the matches in text order, resolving overlaps by highest score and then highest containment."""
        matches = set(self._verified(shingles, is_template_shingle))
        is_covered = np.zeros(len(shingles), bool)
        selected = []
        for match in sorted(
            matches,
            key=lambda m: (
                -self._evidence(m),
                -m.containment,
                m.template,
                m.first,
                -m.stop,
            ),
        ):
            if not is_covered[match.first : match.stop].any():
                is_covered[match.first : match.stop] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rules: MatchRules = MatchRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column: each notice's ``license``, ``containment``, and ``start`` and ``end`` in code points.

    Case, punctuation and line breaks are ignored. When matches overlap, the one with the highest score (shingles
    found minus shingles missing) is kept, so a full license with the copyright holder's name filled in outranks
    a single sentence of it. Ties are broken by highest containment and then by template order.

    NULL and empty texts have no notices, and long texts are not truncated. Every row is scanned independently,
    including duplicates, with no shuffle. Other columns pass through, but an existing ``licenses``
    column is replaced. Empty input returns an empty result.
    """
    matcher = TemplateMatcher(templates, rules)
    license_ids = [template.license for template in templates]

    def scan_batch(texts: pa.Array) -> list:
        words = split_words(texts, ALPHANUMERIC)
        shingles, offsets = hash_shingles(words, rules.shingle_words)
        is_template_shingle = pc.is_in(
            pa.array(shingles), pa.array(matcher.all_shingles)
        ).to_numpy(False)
        notices = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(
            np.diff(lengths_to_offsets(is_template_shingle)[offsets])
        ).tolist():
            doc_slice = slice(offsets[i], offsets[i + 1])
            matches = matcher.find(shingles[doc_slice], is_template_shingle[doc_slice])
            spans = [
                words.byte_span(i, m.first, m.stop + rules.shingle_words - 1)
                for m in matches
            ]
            notices[i] = [
                {
                    "license": license_ids[match.template],
                    "containment": match.containment,
                    "start": start,
                    "end": end,
                }
                for match, (start, end) in zip(
                    matches, byte_spans_to_char_spans(texts[i].as_py().encode(), spans)
                )
            ]
        return [notices]

    schema = "licenses array<struct<license: string, containment: double, start: long, end: long>>"
    return with_arrow_columns(docs, [text_or_empty(text_column)], scan_batch, schema)
