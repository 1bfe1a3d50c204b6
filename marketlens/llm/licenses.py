"""Licence notices quoted in documents, word for word or nearly so.

Overlapping windows run over each text, twice as long as the notices they look
for, so that one window holds each quotation whole. A window is compared with a
notice only if a MinHash value of both agrees. Bands of one value each find four
fifths of a notice in a window, a similarity of 0.19 at least, with a chance of
over 99.8 %; exact shingle containment then decides.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.words import ALPHANUMERIC, mixed, shingles, slices, words

BANDS = 32


class NoticeFinder:
    """Finds notices, given as name and text, by shingles of ``n`` words."""

    def __init__(self, notices: Mapping[str, str], n: int, containment: float) -> None:
        found = words(pa.array(list(notices.values()), pa.string()), ALPHANUMERIC)
        self.n, self.containment, self.names, self.shingles = n, containment, [], []
        for name, a, b in zip(notices, found.bounds[:-1], found.bounds[1:]):
            if b - a >= n:
                self.names.append(name)
                self.shingles.append(np.unique(shingles(found.key[a:b], n)))
        self.factors = mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(1000)) | np.uint64(1)
        #: Window half-lengths, each a power of two: notices of up to so many shingles.
        self.sizes = np.array([1 << (len(s) - 1).bit_length() for s in self.shingles], np.int64)
        self.minima = np.array([[(s * f).min() for f in self.factors] for s in self.shingles], np.uint64).reshape(-1, BANDS)

    def _candidates(self, key: np.ndarray) -> set[tuple[int, int, int]]:
        """Notice, first and last shingle of each window that shares a band with it."""
        found: set[tuple[int, int, int]] = set()
        for band, factor in enumerate(self.factors):
            least, size = key * factor, 1
            while len(least) and size <= self.sizes.max(initial=0):
                if len(own := np.flatnonzero(self.sizes == size)):
                    windows = np.minimum(least[:-1], least[1:]) if len(least) > 1 else least
                    wanted = self.minima[own, band]
                    # One look at 16 bits leaves few windows to compare in full.
                    maybe = np.zeros(1 << 16, bool)
                    maybe[wanted >> np.uint64(48)] = True
                    at = np.flatnonzero(maybe[windows >> np.uint64(48)])
                    for i, j in zip(*np.nonzero(windows[at][:, None] == wanted)):
                        found.add((int(own[j]), int(at[i]) * size, (int(at[i]) + 2) * size))
                least = np.minimum(least[0::2], np.append(least[1::2], least[-1:])[: (len(least) + 1) // 2])
                size *= 2
        return found

    def find(self, key: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float, int, int]]:
        """Text, notice, containment, first word and last (exclusive) of the best quotation of each notice in each text."""
        every, best = shingles(key, self.n), {}
        for notice, a, b in self._candidates(every):
            window = every[a:b]
            hits = np.flatnonzero(np.isin(window, self.shingles[notice])) + a
            text = np.searchsorted(bounds, hits, "right") - 1
            hits, text = hits[hits + self.n <= bounds[text + 1]], text[hits + self.n <= bounds[text + 1]]
            for owner in np.unique(text):
                own = hits[text == owner]
                part = len(np.unique(every[own])) / len(self.shingles[notice])
                if part >= self.containment:
                    first = int(bounds[owner])
                    found = (part, first - int(own[0]), int(own[-1]) + self.n - first)
                    best[int(owner), notice] = max(found, best.get((int(owner), notice), found))
        found = sorted((t, i, part, -first, last) for (t, i), (part, first, last) in best.items())
        return [one for one in found if not any(_says_more(other, one) for other in found if other[0] == one[0])]


def _says_more(other: tuple[int, int, float, int, int], one: tuple[int, int, float, int, int]) -> bool:
    """Whether ``other`` fits the same passage better: notices of related licences share most of their words."""
    overlap = min(other[4], one[4]) - max(other[3], one[3])
    return other[2] > one[2] and 2 * overlap > one[4] - one[3]


def find_licenses(docs: DataFrame, notices: Mapping[str, str], n: int = 5, containment: float = 0.8) -> DataFrame:
    """The licence notices that each text quotes: ``doc_id, license, containment, first_word, last_word``.

    A notice is quoted where a window of the text holds at least ``containment``
    of its shingles of ``n`` words. There is one row for each row of ``docs`` and
    notice found, with its best quotation, the first of equals; ``last_word`` is
    exclusive. Of notices that fit the same passage, the one with the highest
    containment counts. Words are runs of ASCII letters, digits and non-ASCII characters,
    whatever the case of A-Z. NULL and empty texts quote nothing, and neither
    does a notice of fewer than ``n`` words. Columns other than ``doc_id`` and
    ``text`` are ignored. An empty table gives an empty one.
    """
    finder = NoticeFinder(notices, n, containment)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), ALPHANUMERIC)
                rows = finder.find(found.key, found.bounds)
                text, notice, share, first, last = zip(*rows) if rows else ((),) * 5
                ids = part.column("doc_id").take(pa.array(text, pa.int64()))
                names = pa.array([finder.names[i] for i in notice], pa.string())
                columns = [ids, names, pa.array(share, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "license", "containment", "first_word", "last_word"])

    schema = "doc_id long, license string, containment double, first_word long, last_word long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
