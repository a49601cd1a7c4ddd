"""The document pipeline over small tables that the test writes."""

import random

import corpus_pipeline
from tests.llm.test_documents import made_up_text


def test_each_stage_takes_effect(spark, tmp_path):
    # Invented texts, addresses and insults.
    rng = random.Random(3)
    texts = [made_up_text(rng, 80) for _ in range(60)]
    item = made_up_text(rng, 25)
    for k in range(0, 40, 2):
        texts[k] += " you idiot"
    texts[51], texts[53], texts[55] = texts[41], f"{texts[53]} {item}", f"{texts[55]} a@b.example.com"
    rows = [(k, text, "en", "s", len(text or "")) for k, text in enumerate([*texts, None, ""])]
    root = str(tmp_path)
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    labels = [(k, int(k < 40 and k % 2 == 0)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{root}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, root)
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    clean = {k for k in range(62) if not (k < 40 and k % 2 == 0)}
    assert left == [clean, clean - {51}, clean - {51, 53}, clean - {51, 53}]
    assert "[EMAIL]" in docs.filter("doc_id = 55").first().text
    packed = {p.doc_id for r in corpus_pipeline.run(spark, root).collect() for p in r.pieces}
    assert packed == clean - {51, 53, 60, 61}
