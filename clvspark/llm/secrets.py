"""Secrets in texts: fixed patterns, and strings that look random.

Three patterns find what is named or shaped as a secret: values assigned to a
password-like name, access keys and long hexadecimal runs.  Further tokens are
judged by two character Markov models, one of random strings and one of
ordinary identifiers: a token is reported when the logarithm of its likelihood
ratio passes a margin.  The models are trained on labelled samples; by default
these are the secrets that the patterns find in a bounded sample of documents,
and the other long tokens there.  Random strings over the alphabets in which keys
are written join them, as the patterns find few kinds of key, and so do paths,
names and dates in their usual shapes, made of the words of the ordinary tokens.

Null and empty texts have no secrets.  Positions are code points.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.samples import sampled_texts
from clvspark.llm.tables import text_or_empty

#: (kind, pattern, group that is measured, least length of it)
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
RANDOM = "random"
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Documents from which the models are trained by default.
SAMPLE = 20_000
#: Least logarithm of the likelihood ratio, in nats.
MARGIN = 14.0
PRIOR = 20.0
#: Share of characters taken to follow no rule, so that words of a language that
#: the sample lacks don't look random.
APART = 0.2
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets in which keys are written: hexadecimal, base32, base62 and base64.
ALPHABETS = ["0123456789abcdef", _LETTERS + "234567", _LETTERS + _LETTERS.lower() + "0123456789", _LETTERS + _LETTERS.lower() + "0123456789+/"]
#: Random strings over each alphabet that join the training sample.
STRINGS = 5_000
SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the patterns find, by start."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def other_tokens(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Places of long tokens that touch none of the spans."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    return [(a, b) for a, b in tokens if not any(s < b and e > a for s, e, _ in spans)] if spans else tokens


class MarkovRatio:
    """Two first-order character models over ASCII: random against ordinary."""

    def __init__(self, random: list[str], ordinary: list[str]):
        self.ratio = self._logs(random) - self._logs(ordinary)

    @staticmethod
    def _logs(samples: list[str]) -> np.ndarray:
        """Logarithms of transition probabilities, drawn towards how often the
        characters occur at all, as if that had been seen PRIOR times after
        each, and mixed with it by APART.  Row 0 stands for the start."""
        counts = np.zeros((128, 128))
        for s in samples:
            codes = np.frombuffer(("\0" + s).encode(), np.uint8)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        occur = counts.sum(axis=0) + 0.5
        occur /= occur.sum()
        return np.log((1 - APART) * (counts + PRIOR * occur) / (counts.sum(axis=1, keepdims=True) + PRIOR) + APART * occur)

    def score(self, token: str) -> float:
        codes = np.frombuffer(("\0" + token).encode(), np.uint8)
        return float(self.ratio[codes[:-1], codes[1:]].sum())


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, random = [], []
        for text in batch.column(0).to_pylist():
            own = [m[group] for _, pattern, group, least in PATTERNS for m in pattern.finditer(text) if len(m[group]) >= least]
            others = [text[a:b] for a, b in other_tokens(text, pattern_spans(text))]
            tokens += own + others
            random += [True] * len(own) + [False] * len(others)
        yield pa.record_batch([pa.array(tokens, pa.string()), pa.array(random, pa.bool_())], ["token", "random"])


def random_strings(seed: int = 11, count: int = STRINGS, length: int = 32) -> list[str]:
    """``count`` strings over each of the alphabets."""
    random = np.random.default_rng(seed)
    return ["".join(x) for a in ALPHABETS for x in np.array(list(a))[random.integers(len(a), size=(count, length))]]


def usual_names(words: list[str], seed: int = 12, count: int = STRINGS) -> list[str]:
    """``count`` names in each of the shapes in which paths, files, classes,
    constants and dates are written, of up to ten letters of each word."""
    random = np.random.default_rng(seed)
    joined = [lambda w: "_".join(w), lambda w: "-".join(w), lambda w: "/" + "/".join(w), lambda w: "".join(x.capitalize() for x in w),
              lambda w: w[0] + "".join(x.capitalize() for x in w[1:]), lambda w: "_".join(w).upper()]
    names = []
    for _ in range(count if words else 0):
        own = [words[k][: random.integers(3, 11)].lower() for k in random.integers(len(words), size=random.integers(2, 6))]
        names += [join(own) for join in joined]
    for seconds in random.integers(2**31, size=count):
        day = datetime.fromtimestamp(int(seconds), UTC)
        names += [day.strftime(form) for form in ("%Y-%m-%d-%H-%M-%S", "%Y/%m/%d/%H/%M/%S", "%Y%m%d_%H%M%S")]
    return names


def train(samples: DataFrame, most: int = 100_000) -> MarkovRatio:
    """Fit the models to rows (token, random), of which the ``most`` with the
    smallest hashes are used, to random strings and to names in usual shapes."""
    rows = samples.orderBy(F.xxhash64("token"), "token").limit(most).collect()
    ordinary = [t for t, r in rows if not r]
    words = sorted({w for t in ordinary for w in re.findall("[A-Za-z]{3,}", t)})
    return MarkovRatio([t for t, r in rows if r] + random_strings(), ordinary + usual_names(words))


def labelled_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    texts = sampled_texts(docs, SAMPLE, id_column=id_column, text_column=text_column).select("text")
    return texts.mapInArrow(_samples, "token string, random boolean")


def _scan(model: MarkovRatio) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                rows, found = batch.slice(i, 1000), []
                for text in rows.column(1).to_pylist():
                    spans = pattern_spans(text)
                    more = [(a, b, RANDOM) for a, b in other_tokens(text, spans) if model.score(text[a:b]) >= MARGIN]
                    ordered = sorted(spans + more, key=lambda s: s[0]) if more else spans
                    found.append([{"kind": k, "start": a, "end": b} for a, b, k in ordered])
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.record_batch([rows.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return run


def find_secrets(docs: DataFrame, model: MarkovRatio | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and spans (kind, start, end; by start) of every row."""
    model = model or train(labelled_tokens(docs, id_column, text_column))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(_scan(model), SPANS)
