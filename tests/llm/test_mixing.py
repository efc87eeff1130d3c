import numpy as np
import pytest

from trafficlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, s int"


def rows():
    """Made-up documents: one source with half of all words, one long text, and odd rows."""
    draw = np.random.default_rng(3)
    out = [(i, " ".join(f"w{i}_{j}" for j in range(draw.integers(1, 120))), "hot" if i % 2 else f"s{i % 5}", 7, 1)
           for i in range(900)]
    return out + [(900, "long " * 30000, "s0", 7, 1), (901, None, "s1", 7, 1), (902, "", None, 7, 1),
                  (None, "no id here", None, 7, 1), (5, "twice twice", "s1", 7, 1), (5, "twice twice", "s1", 7, 1)]


@pytest.fixture(scope="module")
def mixed(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    return docs, mixing.taken_words(docs).collect()


def test_targets_follow_weights_up_to_the_ceiling():
    assert mixing.targets([100, 100, 100]) == pytest.approx([200, 83.3333, 166.6667], rel=1e-4)
    assert mixing.targets([10, 1000, 0]) == pytest.approx([20, 1495, 0])
    assert mixing.targets([]) == []


def test_permutation_visits_every_block_once():
    for n in (1, 2, 3, 10, 257, 5000):
        seen = mixing.permute(np.arange(n), np.full(n, n), np.full(n, 12345))
        assert sorted(seen) == list(range(n))


def test_shards_add_up_to_the_slots():
    slots = [50_000, 3, 0, 20_000]
    drawn = list(mixing.shard_counts(slots))
    assert [sum(k for _, s, _, k in drawn if s == i) for i in range(4)] == slots
    for source in range(4):
        at = 0
        for _, _, first, n in (d for d in drawn if d[1] == source):
            assert first == at
            at += n


def test_taken_words_reach_the_targets(spark, mixed):
    docs, found = mixed
    assert len(found) == len(rows())
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK_WORDS
    assert sorted(map(str, mixing.taken_words(docs).collect())) == sorted(map(str, found))


def test_texts_of_the_mix_hold_the_taken_words(mixed):
    docs, found = mixed
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    words = {}
    for r in out.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    want = {}
    for r in found:
        want[r.doc_id] = want.get(r.doc_id, 0) + r.taken
    assert words == {k: v for k, v in want.items() if v}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.taken_words(empty).collect() == []
    assert mixing.mixed_documents(empty).collect() == []
