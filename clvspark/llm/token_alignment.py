"""Aligning the tokens of two vocabularies over the same texts.

A byte-level BPE vocabulary (A) reads a space and the text; a SentencePiece
vocabulary (B), which puts that space first by itself, reads the text.  Where
tokens of both end at the same byte, they part the text into groups, such as two
tokens of A against three of B; the last tokens of a group are linked.

Both vocabularies mark tokens that begin with a space.  A place where both have
such a token is a shared end, and parts the text into windows of a word or
so.  What a window's ids align to depends on nothing else, so each tuple of
ids is worked out once by a worker and remembered.

A text whose tokens don't spell it exactly, in either vocabulary, can't be
aligned and has no tokens here, like null and empty texts.  Strings of special
tokens inside a text are plain text.  Repeated rows each get their own result.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvspark.llm.piece_tokens import SPACE
from clvspark.llm.shingles import list_column
from clvspark.llm.tables import small_side, text_or_empty, write_table

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
#: Windows remembered by a worker before it starts afresh.
REMEMBERED = 500_000
#: Characters tokenised at once.  A longer text is cut between two words.
TOGETHER = 1 << 20
#: Where byte-level vocabularies cut texts before merging bytes.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BETWEEN_WORDS = re.compile(r"(?<=[a-z]) (?=[a-z])")


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable
    bytes are themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_vocabulary(byte_file: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary, up to its special tokens."""
    with open(byte_file, encoding="utf-8") as file:
        described = json.load(file)
    ids, letters = described["model"]["vocab"], _byte_letters()
    special = {t["content"] for t in described["added_tokens"] if t["special"]}
    names = sorted(ids.keys() - special, key=ids.get)
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in described["model"]["merges"]]
    if [ids[n] for n in names] != list(range(len(names))) or merged != sorted(merged):
        raise ValueError(f"the ids of {byte_file} are not in the order of its merges")
    return [bytes(letters[c] for c in name) for name in names]


class _Remembered(dict):
    """Alignments of windows by the tuple of their ids, packed; those it lacks are worked out."""

    def __init__(self, work_out: Callable):
        self.work_out = work_out

    def __missing__(self, window: bytes) -> tuple[str, bytes] | None:
        self[window] = found = self.work_out(window)
        return found


class Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.a_bytes = byte_vocabulary(byte_file)
        self.a = Encoding(byte_file, pat_str=BYTE_LEVEL_PARTS, mergeable_ranks={t: i for i, t in enumerate(self.a_bytes)}, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [(self.b.id_to_piece(i), i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i)
                        else p.replace(SPACE, " ").encode() for p, i in pieces]
        self.lengths = [[len(t) for t in side] for side in (self.a_bytes, self.b_bytes)]
        self.names = [*map(str, range(max(map(len, self.lengths))))]
        self.sizes = [np.array(side) for side in self.lengths]
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in (self.a_bytes, self.b_bytes)]
        self.known = _Remembered(self._learn)

    def tokenise(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of A and B for every text.  A cut text's parts begin with a space, as a whole one does."""
        parts, owners = [], []
        for owner, text in enumerate(texts):
            at = 0
            while len(text) - at > TOGETHER and (cut := _BETWEEN_WORDS.search(text, at + TOGETHER)):
                parts.append(text[at : cut.start()])
                owners.append(owner)
                at = cut.end()
            parts.append(text[at:])
            owners.append(owner)
        a: list[list[np.ndarray]] = [[] for _ in texts]
        b: list[list[np.ndarray]] = [[] for _ in texts]
        begin, size = 0, 0
        for i, part in enumerate(parts):
            size += len(part)
            if size > TOGETHER or i == len(parts) - 1:
                now = parts[begin : i + 1]
                for owner, p, y in zip(owners[begin:], now, self.b.encode(now, num_threads=1)):
                    a[owner].append(self.a.encode_to_numpy(" " + p, disallowed_special=()).astype(np.int32))
                    b[owner].append(np.frombuffer(array("i", y), np.int32))
                begin, size = i + 1, 0
        return tuple([x[0] if len(x) == 1 else np.concatenate(x) for x in side] for side in (a, b))

    def _learn(self, window: bytes) -> tuple[str, bytes] | None:
        """Groups and packed links of a window, worked out from the sizes of its
        tokens, or None if its two sides spell different texts."""
        ids = memoryview(window).cast("i").tolist()
        b = [~i for i in ids if i < 0]
        a = ids[: len(ids) - len(b)]
        bytes_a, bytes_b, (sizes_a, sizes_b), name = self.a_bytes, self.b_bytes, self.lengths, self.names
        if b"".join([bytes_a[t] for t in a]) != b"".join([bytes_b[t] for t in b]):
            return None
        groups, links = [], []
        i = j = k = ahead = 0  # a group takes a[i:k] and b[j:m]; A is so many bytes ahead of B
        for m, token in enumerate(b, 1):
            ahead -= sizes_b[token]
            while ahead < 0:
                ahead += sizes_a[a[k]]
                k += 1
            if not ahead:
                groups.append(",".join([name[t] for t in a[i:k]]) + "|" + ",".join([name[t] for t in b[j:m]]))
                links.append(a[k - 1] << 32 | token)
                i, j = k, m
        return ";".join(groups), array("q", links).tobytes()

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[str, np.ndarray] | None:
        """The groups ("a1,a2|b1;a3|b2,b3") and links (a << 32 | b) of one text,
        or None if A and B spell different texts."""
        marks = []
        for ids, sizes, spaced in zip((a, b), self.sizes, self.spaced):
            places = np.flatnonzero(spaced[ids])
            marks.append((places, (np.cumsum(sizes[ids]) - sizes[ids])[places]))
        (places_a, starts_a), (places_b, starts_b) = marks
        of_b = np.full(max(starts_a[-1], starts_b[-1]) + 1, -1)
        of_b[starts_b] = places_b
        shared = of_b[starts_a] >= 0
        # both read a space first, so the first window begins with the text
        cuts_a, cuts_b = np.append(places_a[shared], len(a)), np.append(of_b[starts_a[shared]], len(b))
        # windows one after another, ids of A and then those of B, which are told apart by their sign
        windows = np.empty(len(a) + len(b), np.int32)
        windows[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a
        windows[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = ~b
        keys, edges = windows.tobytes(), ((cuts_a + cuts_b) * 4).tolist()
        found = [self.known[keys[i:j]] for i, j in zip(edges, edges[1:])]
        if None in found:
            return None
        return ";".join([groups for groups, _ in found]), np.frombuffer(b"".join([links for _, links in found]), np.int64)

    def rows(self, texts: list[str]) -> list[tuple]:
        """(n_a, n_b, n_groups, groups, pairs, times) of every text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = []
        for text, a, b in zip(texts, *self.tokenise(texts)):
            aligned = self.align(a, b) if text else None
            if aligned is None:
                found.append((0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int32)))
                continue
            groups, links = aligned
            pairs, times = np.unique(links, return_counts=True)
            found.append((len(a), len(b), len(links), groups, pairs, times.astype(np.int32)))
        return found


@functools.cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One per worker process."""
    return Aligner(byte_file, piece_file)


def _aligned(byte_file: str, piece_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_file, piece_file)
        for batch in batches:
            for i in range(0, len(batch), 200):
                rows = batch.slice(i, 200)
                *counts, groups, pairs, times = zip(*tool.rows(rows.column(1).to_pylist()))
                yield pa.record_batch([rows.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()),
                                       list_column(pairs, pa.int64()), list_column(times, pa.int32())],
                                      ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    return run


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, the numbers of tokens and groups,
    groups as text (ids of A, "|", ids of B; groups apart by ";"), and how many
    times each pair of ids (a << 32 | b) is linked."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(_aligned(byte_file, piece_file), ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """pair, count (its links in all texts) and best: no other id of A is linked
    with the pair's id of B more often.  A vocabulary bounds the pairs per id."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_b))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best (links whose pair is the best of its id
    of B) and count_sum (the counts of all links' pairs) instead of the pairs."""
    aligned = write_table(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = write_table(link_counts(aligned), "link-counts")
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", F.col("link.pairs").alias("pair"), "link.times")
    sums = links.join(small_side(counts), "pair").groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
