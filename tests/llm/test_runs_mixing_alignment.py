"""Periodic runs, mixing and token alignment against plain versions.

All texts and sources here are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from clvspark.llm import mixing, periodic_runs, queries, token_alignment

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(1, "a b"), (2, "a b"), (2, "a b"), (3, ""), (4, None), (None, "a b"), (None, None), (5, "a  b"), (7, " \n\t "),
       (8, "é́ 😀 x"), (9, "long " * 30000), (10, "a b c d " * 9), (11, "▁ under"), (12, "<|endoftext|> <s>\x00"), (13, "日本語 テスト")]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    rows = [(*r, None)[:3] for r in rows]
    return spark.createDataFrame([(i, t, s, 1, "x") for i, t, s in rows], "doc_id long, text string, source string, size int, draw string").repartition(3)


def plain_runs(words, least):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j - i + p >= least:
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_search(spark):
    r = random.Random(5)
    rows = list(ODD[:-5])
    for i in range(20, 320):
        words = [f"w{r.randrange(r.choice([1, 2, 30]))}" for _ in range(r.randrange(70))]
        a, p = r.randrange(len(words) + 1), r.randrange(1, 12)
        rows.append((i, " ".join(words[j] if j < a + p or i % 2 else words[a + (j - a) % p] for j in range(len(words)))))
    rows = [x for x in rows if x[0] != 9]
    got = periodic_runs.periodic_runs(table(spark, rows), least=8).collect()
    want = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words, 8)
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
        want.append((i, len(words), runs, " ".join(kept)))
    assert sorted(((x.doc_id, x.n_words, [tuple(y) for y in x.runs], x.collapsed) for x in got), key=str) == sorted(want, key=str)


def test_one_run_over_a_long_text(spark):
    row, = periodic_runs.periodic_runs(table(spark, [(9, "long " * 300000)])).collect()
    assert [tuple(r) for r in row.runs] == [(0, 300000, 1)] and row.collapsed == "long"


def plain_groups(aligner, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    if not text or any(b"".join(map(side.__getitem__, ids)) != (" " + text).encode() for side, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))):
        return [], [], []
    ends = [{sum(len(side[t]) for t in ids[: k + 1]): k + 1 for k in range(len(ids))} for side, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
    groups, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((a[i : ends[0][end]], b[j : ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return a, b, groups


@pytest.mark.parametrize("broadcast", [True, False])
def test_alignment_equals_plain_search(spark, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "small_side", lambda df: df.hint("broadcast" if broadcast else "merge"))
    r = random.Random(2)
    parts = ["the ", "quoria ", "don't ", "12,345 ", "\n", "  ", "Éclair", "-", "over", "zx", "日本", " "]
    rows = [(i, (t or "")[:400] if t else t) for i, t in ODD] + [(i, "".join(r.choices(parts, k=r.randrange(60)))) for i in range(100, 160)]
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    aligner = token_alignment.Aligner(*files)
    plain = [(i, *plain_groups(aligner, t or "")) for i, t in rows]
    counts = Counter((a[-1], b[-1]) for *_, groups in plain for a, b in groups)
    top = defaultdict(int)
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    want = []
    for i, a, b, groups in plain:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        want.append((i, len(a), len(b), len(links), text, len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links)))
    got = token_alignment.with_link_counts(token_alignment.align_tokens(table(spark, rows), *files)).collect()
    assert sorted((tuple(x) for x in got), key=str) == sorted(want, key=str)


def test_long_texts_are_cut_between_words(monkeypatch):
    aligner = token_alignment.Aligner(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    texts = ["it is  said, that the quoria don't " * 30, "short", "x" * 300 + " y z"]
    whole = aligner.tokenise(texts)
    monkeypatch.setattr(token_alignment, "TOGETHER", 40)
    assert all((x == y).all() for now, then in zip(aligner.tokenise(texts), whole) for x, y in zip(now, then, strict=True))


def test_mix_meets_its_targets(spark, tmp_path):
    r = random.Random(8)
    rows = [(i, "w " * r.randrange(200), r.choice("aaaaaabbc")) for i in range(3000)] + [(5000, "x " * 9000, "c"), (5001, "y", None), (5002, None, "d"), (5003, "", "d")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.mixed_sources(spark, str(tmp_path)).collect()
    assert sorted(got, key=lambda x: x.doc_id) == sorted(queries.mixed_sources(spark, str(tmp_path)).collect(), key=lambda x: x.doc_id)
    source = {i: s for i, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for x in got:
        assert 0 <= x.taken <= 2 * x.size == 2 * len((rows[x.doc_id][1] if x.doc_id < 3000 else dict((i, t) for i, t, _ in rows)[x.doc_id] or "").split())
        sizes[source[x.doc_id]] += x.size
        taken[source[x.doc_id]] += x.taken
        target[source[x.doc_id]] = x.target
    # water-filling by hand: weights 3, 1, 2, 3, 1 for a, b, c, d and no source
    weights, left, want = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1])), 1.5 * sum(sizes.values()), {}
    while over := [s for s in weights if s not in want and left * weights[s] / sum(w for t, w in weights.items() if t not in want) > 2 * sizes[s]]:
        want |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {s: left * w / sum(v for t, v in weights.items() if t not in want) for s, w in weights.items() if s not in want}
    assert all(abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 0.5 for s in weights)


def test_mix_writes_out_whole_and_partial_repetitions(spark):
    rows = [(i, f"a{i} b{i} c{i} d{i}", "s") for i in range(10)] + [(10, "x y", "other")]
    docs = table(spark, rows)
    mixture = mixing.mix(docs, spark.createDataFrame([("s", 1.0)], "source string, weight double"), share=1.5)
    texts = mixing.mixed_texts(docs, mixture).collect()
    assert sum(len(x.text.split()) for x in texts) == 63 and not any(x.doc_id == 10 for x in texts)
    assert sum(x.text not in [t for _, t, _ in rows] for x in texts) == 1  # one document in part


def test_odd_and_empty_tables(spark):
    weights = spark.createDataFrame([(None, 1.0), ("q", 2.0)], "source string, weight double")
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    for rows in (ODD, []):
        docs = table(spark, rows)
        for result in (periodic_runs.periodic_runs(docs), mixing.mix(docs, weights), token_alignment.with_link_counts(token_alignment.align_tokens(docs, *files))):
            assert len(result.collect()) == len(rows)
