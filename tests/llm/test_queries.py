"""The per-document results of the corpus queries against plain Python, on
documents with nulls, repeated rows and repeated texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from clvspark.llm import queries


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]


def hexed(text):
    return sha256(text.encode()).hexdigest()


def same(got, want):
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_exact_duplicates(spark, odd_dir, docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[text].append(i)
    got = [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in queries.exact_duplicates(spark, odd_dir).collect()]
    same(got, [(i, max(groups[t]), len(groups[t]), hexed(t)) for i, t in docs])
    kept = [r.doc_id for r in queries.exact_duplicates(spark, odd_dir).filter("kept").collect()]
    same(kept, [max(ids) for ids in groups.values()])


def test_piece_encoding(spark, odd_dir, docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=queries.vocabulary("piece_bpe_32k.model"))
    want = [(i, len(ids), hexed(",".join(map(str, ids))), hexed(library.decode(ids))) for i, t in docs for ids in [library.encode(t)]]
    same([tuple(r) for r in queries.piece_encoding(spark, odd_dir).collect()], want)


def test_secret_scan(spark, odd_dir, docs):
    kinds = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16)}
    want = []
    for i, text in docs:
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
        want.append((i, *(sum(s[3] == k for s in spans) for k in kinds), hexed(",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)))))
    got = queries.secret_scan(spark, odd_dir).collect()
    same([tuple(r)[:5] for r in got], want)
    assert sum(r.n_assign for r in got) > 0 and all(len(r.spans.split(",")) >= r.n_assign + r.n_access + r.n_hex for r in got if r.spans)


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_scan(spark, odd_dir, docs):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15)}
    want = []
    for i, text in docs:
        spans = [(kind, m.start(), m.end()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m)]
        want.append((i, *(sum(s[0] == k for s in spans) for k in kinds), hexed(",".join(f"{k}:{a}:{b}" for k, a, b in spans))))
    same([tuple(r)[:6] for r in queries.personal_data_scan(spark, odd_dir).collect()], want)


def test_packed_pieces(spark, odd_dir, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = defaultdict(list)
    for i, text in docs:
        tokens[i].append(np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"))
    filled = defaultdict(list)
    pieces = queries.packed_pieces(spark, odd_dir).collect()
    for r in pieces:
        assert any(len(ids) == r.doc_tokens and zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for ids in tokens[r.doc_id])
        filled[r.sequence_id].append((r.offset, r.length))
    for own in filled.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(r.length for r in pieces) == sum(len(x) for own in tokens.values() for x in own) > 2048 * (len(filled) - 1)


def test_balanced_shards(spark, odd_dir, docs):
    rows = queries.balanced_shards(spark, odd_dir).collect()
    same([(r.doc_id, r.size, r.text_crc32) for r in rows], [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in docs])
    slots, totals = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        totals[r.shard] += r.size
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = defaultdict(int)
    for _, text in docs:
        groups[text] += len(text.encode()) + 1
    assert max(totals.values()) <= max(max(groups.values()), 1.01 * sum(totals.values()) / 16)
