"""Each stage's decisions take effect, and clean documents stay."""
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_made_up_documents(spark, tmp_path):
    """Documents of random words: one in four insults, and a copy and a near copy of one text."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(800)]
    texts = [" ".join(draw.choices(words, k=60)) + (" grobnik." if i % 4 == 0 else ".") for i in range(600)]
    texts[301], texts[302] = texts[101], texts[101] + " more"
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        assert docs.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes, name
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {i for i in range(600) if i % 4}
    assert left[0] == clean and left[1] == clean - {301} and left[2] == clean - {301, 302}
    assert left[3] and left[3] <= left[2]
    encoded = corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()
    assert len(encoded) == docs.count() and all(r.ids for r in encoded)
