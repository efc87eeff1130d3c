"""Near duplicates and repeated passages against brute force on made-up texts with odd rows."""
import hashlib
import random
from functools import partial

import numpy as np
import pyarrow as pa

from trafficlens.llm import jaccard_join
from trafficlens.llm.jaccard_join import near_duplicates, one_of_each
from trafficlens.llm.substring_dedup import without_repeats

SCHEMA = "doc_id long, text string, node string"


def texts():
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcde", k=3))
    passage = " ".join(word() for _ in range(40))
    out = [None, "", " \n", "one two", "One  two", "a b c d e", "same " * 300]
    for _ in range(40):
        words = [word() for _ in range(draw.choice([5, 8, 9, 12, 13, 14, 30, 200]))]
        for _ in range(4):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.choice([0, -1, draw.randrange(len(copy))])] = word()
            out.append(" ".join(copy[:draw.choice([len(copy), len(copy) - 1])]) + draw.choice(["", " " + passage]))
    return list(enumerate(out))


def test_components_match_brute_force(spark):
    sets = {}
    for i, text in texts():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts()], SCHEMA)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_copies_that_only_resemble_their_original(spark, monkeypatch):
    """Made-up stars of near copies: each is linked to its original, hardly any to another copy."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 100)  # so that a star takes several blocks
    draw, rows, want = random.Random(6), [], {}
    for star in range(3):
        words = [f"s{star}w{i}" for i in range(104)]
        for i in range(300):
            copy = list(words)
            if i != 150:
                a = draw.randrange(5, 50)
                copy[a], copy[a + draw.randint(6, 45)] = f"x{i}", f"y{i}"
            rows.append((len(rows), " ".join(copy), "x"))
            want[len(want)] = 300 * star
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_texts_that_share_a_passage_send_few_elements_and_are_not_compared(spark):
    """Made-up texts of which a fifth is one common passage, and one pair of near copies."""
    passage = [f"p{i}" for i in range(60)]
    rows = [(n, " ".join(passage + [f"d{n}w{i}" for i in range(240)]), "x") for n in range(50)]
    rows.append((50, rows[7][1] + " more", "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    sets = [jaccard_join.shingle_set(text.encode()) for _, text, _ in rows]
    sent = docs.select("text").mapInArrow(jaccard_join._prefix_batches, "element long, node long, others array<long>").count()
    assert sent < 0.32 * sum(map(len, sets))
    nodes = docs.select("text").mapInArrow(partial(jaccard_join._set_batches, with_elements=False), "n_shingles long, node long")
    holders = jaccard_join.key_holders(docs, nodes).collect()
    assert {7, 50} == {n for n, s in enumerate(sets) if any(jaccard_join._node(s) in r.nodes for r in holders)}
    assert [r.component_id for r in near_duplicates(docs).orderBy("doc_id").collect()] == [*range(50), 7]


def test_bit_maps_never_rule_out_a_link():
    draw = np.random.default_rng(5)
    for n in [*range(2, 70), 127, 128, 129, 1000]:
        x = np.unique(draw.integers(0, 1 << 63, n, np.uint64))
        for lacking in {0, n // 10, n // 5}:
            y = np.unique(np.concatenate([x[lacking:], draw.integers(0, 1 << 63, draw.integers(0, n // 8 + 1), np.uint64)]))
            near = jaccard_join.may_link(*(np.frombuffer(jaccard_join.parity(s), np.uint8) for s in (x, y)), len(x) + len(y))
            assert near or not jaccard_join.linked(x, y)


def test_repeated_passages_match_brute_force(spark):
    seen, want = set(), {}
    for i, text in texts():
        words, gone = (text or "").split(), set()
        for j in range(len(words) - 19):
            if (window := tuple(words[j:j + 20])) in seen:
                gone.update(range(j, j + 20))
            seen.add(window)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts()], SCHEMA)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in without_repeats(docs).collect()} == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert one_of_each(empty).collect() == []
    assert without_repeats(empty).collect() == []


def test_prefix_elements_leave_in_batches_of_bounded_size(monkeypatch):
    monkeypatch.setattr(jaccard_join, "PREFIX_ELEMENTS", 100)
    rows = pa.RecordBatch.from_pydict({"text": [text for _, text in texts()]}, pa.schema({"text": pa.string()}))
    found, sizes = set(), []
    for batch in jaccard_join._prefix_batches(iter([rows])):
        held = [(r["element"], node) for r in batch.to_pylist() for node in [r["node"], *(r["others"] or [])]]
        found.update(held)
        sizes.append(len(held))
    sets = [s for _, text in texts() if len(s := jaccard_join.shingle_set((text or "").encode()))]
    assert found == {(e, jaccard_join._node(s)) for s in sets for e in jaccard_join.prefix(s).view(np.int64).tolist()}
    assert max(sizes) <= 100 + max(len(jaccard_join.prefix(s)) for s in sets)
