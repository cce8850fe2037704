"""From raw documents to packed sequences, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from clvspark.llm import near_dedup, packing
from clvspark.llm.tables import write_table


def test_stages_work_on_what_the_last_one_kept(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts, kept = docs.columns, [docs.count()], {}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, small_dir), name.replace(" ", "-"))
        kept[name] = docs
        counts.append(docs.count())
        assert name == "packing" or docs.columns == columns
    assert all(a >= b > 0 for a, b in zip(counts, counts[1:5]))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    chosen = [r.doc_id for r in kept["quality"].select("doc_id").collect()]
    assert sum(labels.get(i, 1) == 0 for i in chosen) <= 0.1 * len(chosen)
    texts = [r.text for r in kept["exact duplicates"].select("text").collect()]
    assert len(set(texts)) == len(texts) == kept["quality"].select("text").distinct().count()
    unlike = near_dedup.near_duplicates(kept["near duplicates"])
    assert unlike.filter("NOT kept AND n_shingles > 0").isEmpty()
    clean = kept["personal data"]
    assert clean.count() == kept["near duplicates"].count() and clean.filter("text LIKE '%@%.com%'").isEmpty()
    packed = packing.sequences(kept["packing"]).collect()
    assert all(len(r.ids) == 4 * 2048 for r in packed if r.sequence_id < len(packed) - 1)
    assert {i for r in packed for i in r.doc_ids} == {r.doc_id for r in clean.select("doc_id").collect()}
