"""The model must find toxic documents whose labels it never saw, and name the sentence."""
import random
import zlib

from trafficlens.llm.toxicity import fit, score_documents, train, without_toxic

SCHEMA = "doc_id long, text string, score string"


def corpus(n=1600):
    """Made-up texts: random syllables, with a made-up insult in one sentence of every sixth text."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choices(["ka", "lo", "mi", "ten", "ru", "sa"], k=draw.randint(1, 3)))
    docs, labels = [], []
    for i in range(n):
        sentences = [" ".join(word() for _ in range(draw.randint(3, 12))) for _ in range(draw.randint(1, 15))]
        toxic = int(draw.random() < 1 / 6)
        if toxic:
            sentences[draw.randrange(len(sentences))] += draw.choice([" grobnik", " Grobnikov", " zwelf!"]) + " " + word()
        docs.append((i, ". ".join(sentences), "x"))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_documents_and_their_sentences(spark):
    docs, labels = corpus()
    toxic = dict(labels)
    odd = [(None, "ka lo", "x"), (5000, None, "x"), (5001, "", "x"), (5002, "?!", "x"), (5003, "ka lo. " * 20000, "x")]
    table = spark.createDataFrame(docs + odd, SCHEMA)
    model = train(table, spark.createDataFrame([*labels, (3, None), (None, 1)], "doc_id long, toxic int"))
    found = {r.doc_id: r for r in score_documents(table, model).collect()}
    assert len(found) == len(docs) + len(odd)
    held_out = [i for i, _ in labels if zlib.crc32(str(i).encode()) % 4 == 2]
    wrong = [i for i in held_out if (found[i].score >= 0.3) != bool(toxic[i])]
    assert len(wrong) <= len(held_out) * 0.02
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[5000].score == found[5001].score == found[5002].score == 0
    named = [i for i in held_out if toxic[i] and any(
        w in s.lower() for s in found[i].offending for w in ("grobnik", "zwelf"))]
    assert len(named) >= 0.9 * sum(toxic[i] for i in held_out)


def test_filter_keeps_columns_and_clean_rows(spark):
    docs, labels = corpus()
    table = spark.createDataFrame(docs, SCHEMA)
    kept = without_toxic(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert kept.columns == table.columns
    ids = {r.doc_id for r in kept.collect()}
    clean = [i for i, y in labels if not y]
    assert len(ids & set(clean)) >= 0.98 * len(clean)
    assert len(ids - set(clean)) <= 0.05 * len(labels)


def test_one_class_and_empty_tables(spark):
    assert fit([b"a b"], [0]).weights == {} == fit([], []).weights
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_documents(empty, train(empty, labels)).collect() == []
    assert without_toxic(empty, labels).collect() == []
