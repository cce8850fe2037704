"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the
piece they would form: the best pair is merged and its new neighbours join the
agenda until no pair forms a piece; characters outside the vocabulary fall back
to bytes.  Pairs never merge across places that no piece spans, such as before
a space, so texts are cut there and each distinct part is worked out once.  What
is new in an Arrow batch is checked against the sentencepiece library in one
call; a difference is an error.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvspark.llm.shingles import list_column
from clvspark.llm.tables import text_or_empty

SPACE = "▁"
#: Text parts remembered by a worker before it starts afresh.
REMEMBERED = 400_000
#: Parts up to this many characters keep their agenda in a list.
SHORT = 40
NONE = float("inf")
_PARTS = rf"{SPACE}*(?:\p{{L}}+|[^\p{{L}}{SPACE}\n]+)|{SPACE}+|\n"
#: Places at which _PARTS cuts.
_CUTS = rf"\p{{L}}[^\p{{L}}]|[^\p{{L}}{SPACE}]\p{{L}}|[^{SPACE}]{SPACE}|.\n|\n."


class PieceTokenizer:
    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        pieces = range(self.library.get_piece_size())
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in pieces]
        byte = [self.library.is_byte(i) for i in pieces]
        names = [self.library.id_to_piece(i) for i in pieces]
        self.ids = {p: i for i, p in enumerate(names) if not special[i] and not byte[i]}
        self.costs = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = dict(zip((int(names[i][3:5], 16) for i in pieces if byte[i]), (i for i in pieces if byte[i])))
        self.surface = [bytes([int(n[3:5], 16)]) if b else b"" if self.library.is_control(i) else " ⁇ ".encode() if s
                        else n.replace(SPACE, " ").encode() for i, (n, b, s) in enumerate(zip(names, byte, special))]
        whole = any(regex.search(_CUTS, p) for p in self.ids)
        self.parts = regex.compile(r"(?s).+" if whole else _PARTS)
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, part: str) -> tuple[int, ...]:
        """Ids of a part by merging the best-scored adjacent pair, leftmost
        first among equals, until none is left."""
        symbols = self._merged(list(part)) if len(part) <= SHORT else self._merged_long(list(part))
        ids: list[int] = []
        for s in symbols:
            if (found := self.ids.get(s)) is not None:
                ids.append(found)
            else:
                ids += [self.byte_ids[b] for b in s.encode()]
        return tuple(ids)

    def _merged(self, symbols: list[str]) -> list[str]:
        """The agenda as a list by place, which is quickest for a few symbols."""
        cost = self.costs.get
        agenda = [cost(a + b, NONE) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NONE:
            i = agenda.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(symbols[i] + symbols[i + 1], NONE)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + symbols[i], NONE)
        return symbols

    def _merged_long(self, symbols: list[str]) -> list[str]:
        """The agenda as a heap of (cost, place, length); entries whose symbols
        have merged with others since are passed over."""
        n, costs = len(symbols), self.costs
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost, i, 2) for i in range(n - 1) if (cost := costs.get(symbols[i] + symbols[i + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, i, size = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or len(symbols[i]) + len(symbols[j]) != size:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((i, k), (before[i], i)):
                if left >= 0 and right < n and (cost := costs.get(symbols[left] + symbols[right])) is not None:
                    heapq.heappush(agenda, (cost, left, len(symbols[left]) + len(symbols[right])))
        return [s for s in symbols if s]

    def _learn(self, new: set[str]) -> None:
        """Work out new parts, and compare them with the library."""
        parts = [p for p in new if p != "\n"]
        found = list(map(self.merge, parts))
        line_end = self.merge("\n")
        if self.parts.pattern == _PARTS:
            # line ends keep the parts apart, also from the space that the library puts first
            ours = list(chain(self.merge(SPACE), *chain.from_iterable((line_end, f) for f in found)))
            theirs = self.library.encode("\n" + "\n".join(parts)) if parts else ours
        else:
            ours, theirs = found, [tuple(x) for x in self.library.encode([p[1:] for p in parts])]
        if ours != theirs:
            raise ValueError("the merge agenda and the sentencepiece library disagree on this vocabulary")
        self.known.update(zip(parts, found))
        if "\n" in new:
            self.known["\n"] = line_end

    def encode(self, texts: list[str]) -> list[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [self.parts.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if new := {p for parts in cut for p in parts if p not in self.known}:
            self._learn(new)
        return [list(chain.from_iterable(map(self.known.__getitem__, parts))) for parts in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: bytes that form no character become U+FFFD each,
        and the space put before every text goes."""
        text = b"".join(map(self.surface.__getitem__, ids))
        try:
            decoded = text.decode()
        except UnicodeDecodeError:
            decoded = text.decode(errors="surrogateescape").translate(_NO_CHARACTER)
        first = next((i for i in ids if self.surface[i]), None)
        return decoded[1:] if first is not None and self.surface[first][:1] == b" " and first in self._spaced else decoded

    @functools.cached_property
    def _spaced(self) -> set[int]:
        return {i for p, i in self.ids.items() if p.startswith(SPACE)}


_NO_CHARACTER = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@functools.cache
def piece_tokenizer(model_file: str) -> PieceTokenizer:
    """One per worker process."""
    return PieceTokenizer(model_file)


def _encoded(model_file: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(model_file)
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = batch.slice(i, 500)
                ids = tokenizer.encode(rows.column(1).to_pylist())
                yield pa.record_batch([rows.column(0), list_column([np.array(x, np.int32) for x in ids], pa.int32()),
                                       pa.array(map(tokenizer.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return run


def encode_and_decode(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, ids and the text that the ids decode to, for every row; null
    texts count as empty and have no ids."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInArrow(_encoded(model_file), "doc_id long, ids array<int>, decoded string")
