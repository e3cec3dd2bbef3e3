"""The corpus pipeline on a small made-up corpus, stage by stage and as a whole."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, sentences
from tests.llm.test_models import ENGLISH, INSULTS, labels

WORDS = [f"{a}{b}" for a in ENGLISH for b in ("", "s", "ly", "ing")]


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    clean = sentences(1, WORDS, 300, 60)
    toxic = [f"{t} {' '.join(INSULTS)}" for t in sentences(2, WORDS, 60, 60)]
    poor = ["#%& " * 60] * 5 + ["q§x " * 50] * 5
    copies = [f"{clean[0]} again", clean[1], clean[2]]
    item = " ".join(clean[250].split()[5:20])
    texts = clean + toxic + poor + copies
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, int(not 360 <= i < 370), int(300 <= i < 360)) for i in range(len(texts))]
    labels(spark, marks).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    left = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert not left & set(range(300, len(texts)))
    assert 250 not in left and len(left) >= 290
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality", "near duplicates", "benchmark passages", "packing"]
