import re

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.exact_dedup import exact_duplicates, keep_state, sha256_hex, without_duplicates

SCHEMA = "doc_id long, text string, kept string"
ROWS = [(5, "a b", "x"), (3, "a \t b", "y"), (9, "a b ", None), (None, "a\nb", "x"), (7, None, "x"), (6, "", "x"),
        (8, "lone", "x"), (None, "no id", "x"), (4, "twice", "x"), (4, "twice", "x"), (2, "long " * 20000, "x"),
        (1, "long  " * 20000, "x")]


def expected_groups(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted(((i, min((j for j in ids if j is not None), default=None), len(ids))
                   for ids in groups.values() for i in ids), key=repr)


@pytest.mark.parametrize("digest", [sha256_hex, lambda text: F.substring(sha256_hex(text), 1, 1),
                                    lambda text: F.lit("same")])
def test_groups_match_brute_force_also_when_digests_collide(spark, digest):
    found = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA), digest).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=repr) == expected_groups(ROWS)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, _ in ROWS})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_filter_keeps_columns_and_one_row_of_each_group(spark):
    kept = without_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert sorted(map(repr, (r.doc_id for r in kept.collect()))) == sorted(map(repr, [3, 9, 6, 8, None, 4, 1]))


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    assert without_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_state_outlives_a_restart(spark, tmp_path):
    """A digest seen before the restart still holds its first row when a copy arrives later."""
    prints, folder = str(tmp_path / "prints"), str(tmp_path / "run")
    schema = "doc_id long, digest string, _file string, _row long"
    spark.createDataFrame([(5, "d", "f", 0), (6, "e", "f", 1)], schema).write.parquet(prints)
    keep_state(spark, prints, folder).collect()
    spark.createDataFrame([(7, "d", "g", 0)], schema).write.mode("append").parquet(prints)
    found = {r.digest: (r["first"].doc_id, r.group_size) for r in keep_state(spark, prints, folder).collect()}
    assert found == {"d": (5, 2), "e": (6, 1)}
