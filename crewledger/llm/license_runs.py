"""Match every span of consecutive sentences in a text against licence templates.

The text is scanned once, with an LRU cache recording the sentence in which each bigram last began.
Iterating the cache in reverse gives the distinct bigrams of all spans that end at the current
sentence. The cache is capped at the size of the largest span that could match, so the running time
is linear even for repetitive text.
"""

from collections import OrderedDict, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class TemplateBigrams(NamedTuple):
    """A template's bigrams and the conditions for matching it.

    A matching span has between ``least`` and ``most`` distinct bigrams, including at least one of
    the anchor bigrams in ``telltales``.
    """

    license: str
    bigrams: list[str]
    telltales: list[str]
    least: int
    most: int


class _Match(NamedTuple):
    dice: float
    wording: int
    # Number of bigrams shared with the template, and the span's position in the text's bigrams.
    shared: int
    places: slice


class TemplateMatcher:
    """Finds licence templates in texts with one sentence per line and space-separated words."""

    def __init__(self, templates: Iterable[TemplateBigrams], threshold: float) -> None:
        self.wordings = sorted(templates)
        self.threshold = threshold
        self.by_telltale = defaultdict(list)
        for index, template in enumerate(self.wordings):
            for anchor in template.telltales:
                self.by_telltale[anchor].append(index)

    def licenses_in(self, text: str) -> dict[str, float]:
        """Return the highest Dice coefficient of each licence found in the text.

        Part of one licence often resembles another, as with BSD-3-Clause and BSD-2-Clause. A span
        therefore counts only if most of the bigrams it shares with its template occur outside
        higher-scoring matches.
        """
        bigram_to_id = {}
        pairs = map(" ".join, pairwise(text.split()))
        bigram_ids = np.array(
            [bigram_to_id.setdefault(pair, len(bigram_to_id)) for pair in pairs]
        )
        templates = self._possible(bigram_to_id)
        if not templates:
            return {}
        is_shared = np.column_stack(
            [_bigram_mask(bigram_to_id, t.bigrams) for t in templates]
        )
        is_anchor = _bigram_mask(
            bigram_to_id, (pair for t in templates for pair in t.telltales)
        )
        sentence_lengths = [len(sentence.split()) for sentence in text.split("\n")]
        matches = self._matches(
            templates, bigram_ids, sentence_lengths, is_shared, is_anchor
        )

        def is_mostly_uncovered(match: _Match) -> bool:
            uncovered_ids = np.unique(
                bigram_ids[match.places][is_uncovered[match.places]]
            )
            return 2 * is_shared[uncovered_ids, match.wording].sum() > match.shared

        scores = {}
        is_uncovered = np.ones(len(bigram_ids), bool)
        by_dice = attrgetter("dice")
        for dice, tied_matches in groupby(
            sorted(matches, key=by_dice, reverse=True), by_dice
        ):
            for match in list(filter(is_mostly_uncovered, tied_matches)):
                is_uncovered[match.places] = False
                scores.setdefault(templates[match.wording].license, float(dice))
        return scores

    def _possible(self, bigram_to_id: dict[str, int]) -> list[TemplateBigrams]:
        """Return the templates that overlap the full text enough to match, ordered by licence."""
        bigrams = bigram_to_id.keys()
        indices = {
            i
            for pair in bigrams & self.by_telltale.keys()
            for i in self.by_telltale[pair]
        }
        candidates = (self.wordings[i] for i in sorted(indices))
        return [t for t in candidates if len(bigrams & t.bigrams) >= t.least]

    def _matches(
        self,
        templates: list[TemplateBigrams],
        bigram_ids: np.ndarray,
        sentence_lengths: list[int],
        is_shared: np.ndarray,
        is_anchor: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield each span that reaches the threshold with its best template (the first if tied)."""
        template_sizes = np.array([len(template.bigrams) for template in templates])
        max_bigrams = max(template.most for template in templates)
        for recent_ids, sizes, starts, stop in _candidate_spans(
            bigram_ids, sentence_lengths, is_anchor, max_bigrams
        ):
            overlap = is_shared[recent_ids].cumsum(axis=0)[sizes - 1]
            dice = 2 * overlap / (sizes[:, None] + template_sizes)
            for span in np.flatnonzero(dice.max(axis=1) >= self.threshold):
                best = dice[span].argmax()
                yield _Match(
                    dice[span, best],
                    best,
                    overlap[span, best],
                    slice(starts[span], stop),
                )


def _candidate_spans(
    bigram_ids: np.ndarray,
    sentence_lengths: list[int],
    is_anchor: np.ndarray,
    max_bigrams: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Yield the spans of up to ``max_bigrams`` bigrams ending at each sentence near an anchor.

    Each tuple holds the distinct bigram ids (most recent first), the number of those in each span,
    each span's start offset and their common stop offset. A span is skipped if it contains a
    shorter span with the same bigrams.
    """
    ends = np.cumsum(sentence_lengths)
    sentence_start = np.repeat(ends - sentence_lengths, sentence_lengths)[:-1]
    last_anchor_start = np.maximum.accumulate(
        np.where(is_anchor[bigram_ids], sentence_start, -1)
    )
    occurrences = list(zip(bigram_ids.tolist(), sentence_start.tolist()))
    last_seen, evicted_start = OrderedDict(), -1
    for prev_stop, stop in pairwise(np.unique([0, *(ends - 1).clip(min=0)]).tolist()):
        redundant_start = min(
            last_seen.get(bigram, -1) for bigram, _ in occurrences[prev_stop:stop]
        )
        for bigram, start in occurrences[prev_stop:stop]:
            last_seen[bigram] = start
            last_seen.move_to_end(bigram)
        while len(last_seen) > max_bigrams:
            _, evicted_start = last_seen.popitem(last=False)
        if last_anchor_start[stop - 1] > max(evicted_start, redundant_start):
            starts = np.fromiter(reversed(last_seen.values()), int)
            is_sentence_boundary = np.diff(starts, append=evicted_start) != 0
            sizes = (
                np.flatnonzero(is_sentence_boundary & (starts > redundant_start)) + 1
            )
            yield np.fromiter(reversed(last_seen), int), sizes, starts[sizes - 1], stop


def _bigram_mask(bigram_to_id: dict[str, int], bigrams: Iterable[str]) -> np.ndarray:
    """Return a boolean mask over a text's bigram ids that is true for those in ``bigrams``."""
    mask = np.zeros(len(bigram_to_id), bool)
    mask[[bigram_to_id[bigram] for bigram in bigrams if bigram in bigram_to_id]] = True
    return mask
