"""Exact copies against a plain dictionary of texts, over rows made up for this test."""

import hashlib
import string

from archspark.llm import exact_index

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = ["Same text", "same TEXT", "same text ", None, "", "É", "é", "x" * 200_000, "X" * 200_000, "a\x00b", "A\x00B", "İ", "i̇"]


def test_copies_equal_a_dictionary_of_texts(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS * 3)] + [(3, None, "again"), (None, "Same text", "no id"), (None, "alone", "no id")]
    rows += [(100 + i, f"number {i // 2}", "") for i in range(400)] + [(1000 + i, "HOT", "") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(5)
    groups: dict = {}
    for i, text, _ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    want = []
    for i, text, _ in rows:
        text = (text or "").translate(LOWER)
        best = max((x for x in groups[text] if x is not None), default=None)
        want.append((i, best, len(groups[text]), i == best, hashlib.sha256(text.encode()).hexdigest()))
    for most in (10, 500_000):
        assert sorted(map(tuple, exact_index.exact_copies(docs, most=most).collect()), key=repr) == sorted(want, key=repr)
    assert exact_index.exact_copies(docs.limit(0)).count() == 0


def test_index_splits_overfull_buckets(spark, tmp_path):
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    exact_index.write_index(docs, str(tmp_path / "index"), most=300)
    buckets = exact_index.read_index(spark, str(tmp_path / "index")).groupBy("bucket").agg({"key": "count"}).collect()
    assert sum(r[1] for r in buckets) == 2000 and len(buckets) > 6 and max(r[1] for r in buckets) <= 300


def test_directory_doubles_where_needed():
    # Three quarters of the keys begin with the bits 11: only that side splits further.
    counts = {0: 5, 5: 5, 12: 10, 13: 10, 15: 10}
    assert exact_index.split_buckets(counts, 4, 10) == [(0, 7), (8, 11), (12, 12), (13, 13), (14, 15)]
    assert exact_index.split_buckets({3: 99}, 2, 10) == [(0, 1), (2, 2), (3, 3)]
    assert exact_index.split_buckets({}, 3, 10) == [(0, 7)]
