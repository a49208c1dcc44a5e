"""Which documents come out of the corpus pipeline, with documents made up for the test among real ones."""

import os
import random

import corpus_pipeline
from shopwindow.llm.common import table


def _tables(spark, folder, documents, source):
    documents.write.parquet(os.path.join(folder, "documents.parquet"))
    for name in ("benchmark", "labels"):
        table(spark, source, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stages_drop_copies_and_benchmark_passages_and_keep_clean_documents(spark, sf001, scratch):
    documents = table(spark, sf001, "documents")
    good = [r for r in documents.join(table(spark, sf001, "labels").where("quality = 1"), "doc_id").orderBy("doc_id").collect() if len(r.text.split()) > 150]
    words = good[0].text.split()
    random.Random(1).shuffle(words)
    clean = " ".join(words)
    item = max((r.text for r in table(spark, sf001, "benchmark").collect() if r.text), key=len)
    random.Random(2).shuffle(words)
    added = {-1: clean, -2: clean, -3: clean + "\n", -4: " ".join([*words[:100], item, *words[100:150]])}
    made = spark.createDataFrame([(i, t, "en", "made-up", len(t)) for i, t in added.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = documents.unionByName(made.select(*[made[f.name].cast(f.dataType) for f in documents.schema]))
    folder = _tables(spark, scratch, docs, sf001)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        assert docs.columns == documents.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert {-1, -2, -3, -4} <= kept[0] and {r.doc_id for r in good} <= kept[0]
    assert len(kept[1] & {-1, -2, -3}) == 1 and -4 in kept[1]
    assert kept[1] - kept[2] >= {-4} and len(kept[2] & {-1, -2, -3}) == 1


def test_an_empty_table_gives_no_tokens(spark, sf001, scratch):
    folder = _tables(spark, scratch, table(spark, sf001, "documents").limit(0), sf001)
    assert corpus_pipeline.run(spark, folder).count() == 0
