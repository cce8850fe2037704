"""Passages that repeat with a fixed period, such as a word, a line or a whole
paragraph said over and over.

A run is a stretch of consecutive words that equal the words ``period`` places
before them, is at least two periods long and can't be extended.  For every
period p, each text is compared with itself p words on at the places 0, p, 2p, ...;
every run of that period covers two such places.  From a pair of equal words there,
the longest common extension to both sides gives the whole run.

Extensions come from a difference cover: of every 7 places 3 are chosen so that
any two places reach chosen ones after the same few steps.  Only the suffixes at
chosen places are sorted; the words of those few steps are compared one by one,
and the rest is the least common prefix between two neighbours of the sorted order,
read from a table of minima.

Words are maximal stretches of characters other than space and U+0009 to U+000D,
compared as they are.  Null and empty texts have no words and no runs.  Repeated
rows each get their own result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.tables import text_or_empty

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
#: Words of several texts that are worked on together; a longer text comes alone.
TOGETHER = 100_000
#: Pairs of places compared at once.
PAIRS = 1 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Every difference modulo CYCLE is one of two members of COVER.
CYCLE, COVER = 7, (0, 1, 3)
_SLOT = np.array([COVER.index(r) if r in COVER else -1 for r in range(CYCLE)])
#: Steps after which two places, given modulo CYCLE, both lie in the cover.
_STEPS = np.array([[next(d for d in range(CYCLE) if {(i + d) % CYCLE, (j + d) % CYCLE} <= set(COVER)) for j in range(CYCLE)]
                   for i in range(CYCLE)])


class CommonExtensions:
    """Length of the longest common prefix of any two suffixes of ``words``,
    exact up to ``longest`` and at least that beyond."""

    def __init__(self, words: np.ndarray, longest: int):
        blocks = len(words) // CYCLE + 2
        self.words = np.zeros((blocks + 1) * CYCLE, np.int64)  # 0 stands after the end
        self.words[: len(words)] = words + 1
        places = (np.arange(blocks)[:, None] * CYCLE + COVER).ravel()

        ranks = [self._rank(places)]
        step, covered = len(COVER), CYCLE  # moving on by CYCLE words moves on by len(COVER) chosen places
        while covered < longest and ranks[-1].max() < len(places) - 1:
            after = np.zeros(len(places), np.int64)
            after[:-step] = ranks[-1][step:] + 1
            ranks.append(self._numbered(ranks[-1] * (len(places) + 1) + after))
            step, covered = step * 2, covered * 2
        order = np.argsort(ranks[-1], kind="stable")
        self.rank = np.empty(len(places), np.int64)
        self.rank[order] = np.arange(len(places))

        self.least = [self._neighbours(places, order, ranks)]
        while 2 ** len(self.least) <= len(order):
            half, last = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _numbered(keys: np.ndarray) -> np.ndarray:
        return np.unique(keys, return_inverse=True)[1]

    def _rank(self, places: np.ndarray) -> np.ndarray:
        """Order of the CYCLE words from every chosen place on."""
        bits = int(self.words.max()).bit_length() or 1
        ranks, room = np.zeros(len(places), np.int64), 62 - len(places).bit_length()
        for first in range(0, CYCLE, max(1, room // bits)):
            for k in range(first, min(CYCLE, first + max(1, room // bits))):
                ranks = (ranks << bits) | self.words[places + k]
            ranks = self._numbered(ranks)
        return ranks

    def _neighbours(self, places: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each chosen suffix and the next in order."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in reversed(range(len(ranks))):
            inside = np.maximum(a, b) < len(places)
            same = inside.copy()
            same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
            common += same * (CYCLE << level)
        left, right = places[order[:-1]] + common, places[order[1:]] + common
        going = np.maximum(left, right) < len(self.words) - CYCLE
        for k in range(CYCLE - 1):
            going[going] = self.words[left[going] + k] == self.words[right[going] + k]
            common += going
        return common

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For places i != j, up to and including the end of the words."""
        steps = _STEPS[i % CYCLE, j % CYCLE]
        common, going = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for k in range(int(steps.max(initial=0))):
            going &= (k >= steps) | (self.words[i + k] == self.words[j + k])
            common += going & (k < steps)
        i, j, steps = i[going], j[going], steps[going]
        a, b = (self.rank[(x + steps) // CYCLE * len(COVER) + _SLOT[(x + steps) % CYCLE]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        rest = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            rest[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - 2**k])
        common[going] += rest
        return common


def _places(first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, place, period) for the places 0, p, 2p, ... of every text and
    period p, so long as the place p words on is in the text."""
    periods = sizes // 2
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    count = (sizes[text] - 1) // period
    done = np.cumsum(count)
    begin = 0
    while begin < len(text):
        end = max(begin + 1, int(np.searchsorted(done, done[begin] + PAIRS)))
        n = count[begin:end]
        which = np.repeat(np.arange(begin, end), n)
        k = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
        yield text[which], first[text[which]] + k * period[which], period[which]
        begin = end


def find_runs(words: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of all runs of at least ``least`` words in
    texts that lie end to end in ``words``, by text, start and period."""
    first = np.cumsum(sizes) - sizes
    found = []
    forward = backward = None
    for text, i, period in _places(first, sizes):
        same = words[i] == words[i + period]
        text, i, period = text[same], i[same], period[same]
        if not len(i):
            continue
        if forward is None:
            forward, backward = (CommonExtensions(w, int(sizes.max())) for w in (words, words[::-1]))
        begin, end = first[text], first[text] + sizes[text]
        after = np.minimum(forward(i, i + period), end - i - period)
        before = np.minimum(backward(len(words) - i, len(words) - i - period), i - begin)
        run = (after + before >= period) & (after + before + period >= least)
        found.append(np.stack([text, i - before - begin, after + before + period, period])[:, run])
    if not found:
        return tuple(np.zeros((4, 0), np.int64))
    runs = np.concatenate(found, axis=1)
    # a run shows up under every multiple of its period as well, in the same place
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    runs = runs[:, np.append(True, (runs[:3, 1:] != runs[:3, :-1]).any(axis=0))[: runs.shape[1]]]
    return tuple(runs[:, np.lexsort((runs[3], runs[1], runs[0]))])


def _worked_out(ids: list, texts: list[list[str]], least: int) -> pa.RecordBatch:
    numbers: dict[str, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    text, start, length, period = find_runs(flat, sizes, least)
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    collapsed = []
    for words, a, b in zip(texts, edges, edges[1:]):
        if a < b:
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start[a:b] + period[a:b], 1)
            np.add.at(depth, start[a:b] + length[a:b], -1)
            words = [w for w, d in zip(words, np.cumsum(depth).tolist()) if not d]
        collapsed.append(" ".join(words))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs),
                            pa.array(collapsed, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def _in_batches(least: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, n = [], [], 0
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _WORD.findall(text.as_py())
                if texts and n + len(words) > TOGETHER:
                    yield _worked_out(ids, texts, least)
                    ids, texts, n = [], [], 0
                ids.append(i)
                texts.append(words)
                n += len(words)
            if texts:
                yield _worked_out(ids, texts, least)

    return run


def periodic_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, the runs of at least
    ``least`` words by start and period (start is a word number from 0), and
    collapsed, the words joined by single spaces without those that a run
    repeats, that is, all of a run after its first period."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(_in_batches(least), RUNS)
