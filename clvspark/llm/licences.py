"""Licence notices in texts: a trained paragraph classifier.

Paragraphs are runs of lines with words, and each single line as well, so that
wrapped notices are read whole and short ones between other lines are found;
comment marks are no words.  A paragraph's hashed word n-grams (one to three words) enter a
sparse multinomial logistic regression over licence families and a class for
all else.  The model is trained on the notices of each family, whole and with
words left out, replaced or cut, against lines from a bounded sample of the
corpus and shuffled notices.  Below a probability that a held-out part of the
other lines almost never reaches, a paragraph that talks about licences is of
family ``unknown``.  A prediction is confirmed if enough of one notice's word
pairs stand in the paragraph.

Null, empty and licence-free texts have an empty list.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.licence_texts import NOTICES
from clvspark.llm.samples import sampled_texts
from clvspark.llm.shingles import column_bytes, ngrams, words
from clvspark.llm.tables import text_or_empty

#: Documents whose lines stand for all other text, and lines taken of them.
SAMPLE, SAMPLE_LINES = 2_000, 4_000
BITS = 18
BUCKETS = 1 << BITS
#: Share of held-out other lines that may pass as a licence.
FALSE_SHARE = 0.001
#: Share of a notice's word pairs that confirms a family.
CONFIRMING = 0.6
UNKNOWN = "unknown"
LICENCES = "doc_id long, licences array<struct<family:string,probability:double,confirmed:boolean,start:int,end:int>>"
FIELDS = ("family", "probability", "confirmed", "start", "end")
#: Characters that are classified at once.
BLOCK = 1 << 20
_WORD = re.compile(r"[^\W_]+")


def paragraph_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(line, n-gram) of the different n-grams of each line, in order."""
    data, offsets = column_bytes(pa.array([" ".join(_WORD.findall(x)) for x in lines], pa.string()))
    hashes, row, _, _ = words(data, offsets)
    keys = []
    for n in (1, 2, 3):
        grams = (ngrams(hashes, n) & np.uint64(BUCKETS - 1)).astype(np.int64)
        first, last = row[: len(grams)], row[n - 1 :]
        keys.append(((first << BITS) + grams)[first == last[: len(grams)]])
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> BITS, keys & (BUCKETS - 1)


def _pairs(text: str) -> set[tuple[str, str]]:
    found = _WORD.findall(text.lower())
    return set(zip(found, found[1:]))


class LicenceModel:
    def __init__(self, weights: np.ndarray, threshold: float):
        self.families = [*NOTICES]
        self.weights, self.threshold = weights, threshold  # last column: all else
        self.notices = {f: [_pairs(t) for t in texts] for f, texts in NOTICES.items()}
        used = Counter(w.lower() for texts in NOTICES.values() for t in texts for w in set(_WORD.findall(t)))
        #: A line that is like no family is only an unknown licence if it has one of these words.
        self.telling = re.compile(r"licen[sc]|permi|redistribut|copyright|public domain|warrant|spdx|free software|creative commons", re.I)
        self.vocabulary = set(used)

    def probabilities(self, lines: list[str]) -> np.ndarray:
        owner, index = paragraph_features(lines)
        counts = np.bincount(owner, minlength=len(lines))
        scores = np.zeros((len(lines), self.weights.shape[1]))
        if len(owner):  # lines without n-grams have no range to sum
            scores[counts > 0] = np.add.reduceat(self.weights[index], (np.cumsum(counts) - counts)[counts > 0], axis=0)
        scores /= np.sqrt(np.maximum(1, counts))[:, None]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def confirms(self, family: str, line: str) -> bool:
        pairs = _pairs(line)
        return any(len(n & pairs) >= CONFIRMING * len(n) for n in self.notices[family])

    def within(self, family: str, line: str) -> bool:
        """Whether most of the line's word pairs stand in one notice of the family."""
        pairs = _pairs(line)
        return any(len(n & pairs) >= CONFIRMING * len(pairs) for n in self.notices[family])

    def classify(self, lines: list[str]) -> list[tuple[str, float, bool] | None]:
        """(family, probability, confirmed) of each line, None for no licence."""
        result = []
        for line, p in zip(lines, self.probabilities(lines) if lines else []):
            best = int(p[:-1].argmax())
            if p[best] >= self.threshold:
                family = self.families[best]
                result.append((family, float(p[best]), self.confirms(family, line)))
            elif not self.telling.search(line):
                result.append(None)
            else:
                # not like any family, though more of its words come from notices than not
                own = [w.lower() in self.vocabulary for w in _WORD.findall(line)]
                result.append((UNKNOWN, float(1 - p[-1]), False) if own and 2 * sum(own) > len(own) else None)
        return result


def fit(other_lines: list[str], steps: int = 80, rate: float = 0.3, penalty: float = 1e-4, seed: int = 5) -> LicenceModel:
    """Train on the notices and on lines that are no licences; a quarter of
    the latter is held out for the threshold."""
    random = np.random.default_rng(seed)
    held, other = other_lines[::4], [x for i, x in enumerate(other_lines) if i % 4]
    lines, classes = [], []
    filler = [w for x in other[:2000] for w in x.split()[:5]] or ["and"]
    for c, texts in enumerate(NOTICES.values()):
        for text in texts:
            own = text.split()
            lines.append(text)
            for _ in range(20):
                kept = [w if random.random() > 0.05 else filler[random.integers(len(filler))] for w in own if random.random() > 0.05]
                a = random.integers(0, 1 + len(kept) // 4)
                lines.append(" ".join(kept[a : len(kept) - random.integers(0, 1 + len(kept) // 5)]))
            classes += [c] * 21
    for text in [t for texts in NOTICES.values() for t in texts]:
        lines.append(" ".join(random.permutation(text.split())))
        classes.append(len(NOTICES))
    lines += other
    classes = np.array(classes + [len(NOTICES)] * len(other))
    owner, index = paragraph_features(lines)
    used, index = np.unique(index, return_inverse=True)
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(lines))))
    k = len(NOTICES) + 1
    w, squares = np.zeros((len(used), k)), np.full((len(used), k), 1e-6)
    target = np.eye(k)[classes]
    share = 1 / np.bincount(classes, minlength=k)[classes]  # every class counts the same
    for _ in range(steps):
        scores = np.stack([np.bincount(owner, w[index, c], len(lines)) for c in range(k)], 1) * scale[:, None]
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        gap = (target - p) * (share * scale)[:, None]
        grad = np.stack([np.bincount(index, gap[owner, c], len(used)) for c in range(k)], 1) - penalty * w
        squares += grad**2
        w += rate * grad / np.sqrt(squares)
    weights = np.zeros((BUCKETS, k), np.float32)
    weights[used] = w
    model = LicenceModel(weights, 0.5)
    if held:
        model.threshold = max(0.5, float(np.quantile(model.probabilities(held)[:, :-1].max(axis=1), 1 - FALSE_SHARE)))
    return model


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LicenceModel:
    """Lines of the sample that mention a licence are left out of the other lines."""
    texts = sampled_texts(docs, SAMPLE, id_column=id_column, text_column=text_column)
    lines = texts.select(F.explode(F.slice(F.split("text", "\n"), 1, 50)).alias("line")).filter(
        ~F.col("line").rlike("(?i)licen[sc]e|copyright|public domain|redistribut|permission")).select(F.substring("line", 1, 400).alias("line"))
    return fit([r.line for r in lines.limit(SAMPLE_LINES).collect()])


def _paragraphs(text: str) -> list[list[tuple[int, int]]]:
    """Places of the lines of every run of lines that have words."""
    runs, start, open_ = [], 0, False
    for line in text.split("\n"):
        if _WORD.search(line):
            if not open_:
                runs.append([])
            runs[-1].append((start, start + len(line)))
            open_ = True
        else:
            open_ = False
        start += len(line) + 1
    return runs


def _settled(model: LicenceModel, text: str, lines: list[dict], whole: dict | None) -> list[dict]:
    """What is reported of a paragraph: what its lines show, unless only the
    whole shows a family; then lines that are fragments of its notice go."""
    if whole is None or whole["family"] == UNKNOWN or any(x["confirmed"] and x["family"] == whole["family"] for x in lines):
        return lines
    if not whole["confirmed"]:
        return lines if any(x["family"] != UNKNOWN for x in lines) else [whole]
    own = [x for x in lines if x["confirmed"] or x["family"] not in (whole["family"], UNKNOWN)
           and not model.within(whole["family"], text[x["start"] : x["end"]])]
    return sorted([whole, *own], key=lambda x: x["start"])


def _found(model: LicenceModel, texts: list[str]) -> Iterator[list[dict]]:
    runs = [_paragraphs(t) for t in texts]
    # the lines of a paragraph, then the whole if it has several
    places = [[[*run, (run[0][0], run[-1][1])] if len(run) > 1 else run for run in own] for own in runs]
    hits = iter(model.classify([t[a:b] for t, own in zip(texts, places) for run in own for a, b in run]))
    for text, own in zip(texts, places):
        found = []
        for run in own:
            shown = [dict(zip(FIELDS, (*hit, a, b))) if (hit := next(hits)) else None for a, b in run]
            whole = shown.pop() if len(run) > 1 else None
            found += _settled(model, text, [x for x in shown if x], whole)
        yield found


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in turn, in lists of about BLOCK characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _scan(model: LicenceModel) -> Callable:
    kind = pa.list_(pa.struct(list(zip(FIELDS, (pa.string(), pa.float64(), pa.bool_(), pa.int32(), pa.int32())))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                rows = batch.slice(i, 1000)
                found = [x for block in _blocks(rows.column(1).to_pylist()) for x in _found(model, block)]
                yield pa.record_batch([rows.column(0), pa.array(found, kind)], ["doc_id", "licences"])

    return run


def find_licences(docs: DataFrame, model: LicenceModel | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and licences of every row; start and end give the paragraph in code points."""
    model = model or train(docs, id_column, text_column)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(_scan(model), LICENCES)
