"""Personal data in fixed and in other forms.  All names, addresses and numbers are made up."""

import re

from pyspark.ml.classification import GBTClassifier

from archspark.llm.personal_data import KINDS, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def brute_force(text):
    """Spans of fixed format, found kind by kind with plain patterns."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((KINDS.index(kind), *m.span()))
    return sorted(found)


def corpus():
    texts = []
    for i in range(400):
        texts.append(f"Write to user{i}@mail{i % 7}.example.com or call +44 20 7946 {i:04}. Room {i}, 2020-01-{i % 28 + 1:02}, pages {i}-{i + 9}.")
        texts.append(f"We met at noon.Then {i} people left at {i}.30 for 12 34 days; order 2021/{i:04}/17 of 19{i % 90 + 10}-20{i % 90 + 10} came at last.")
    return texts


def test_base_spans_equal_plain_patterns(spark):
    odd = [None, "", "é\U0001F642 a@b.c,d@e.f 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111-4111111111111111", "4111111111111111 +1 (555) 555-0100",
           "+12345678+12345678", "@@a@b", "a@b.c" * 30, "0000000000000000"]
    texts = odd + corpus()[:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: [tuple(s) for s in r.base] for r in personal_spans(docs).collect()} == dict(enumerate(map(brute_force, texts)))
    assert personal_spans(docs.limit(0)).collect() == []


def test_other_forms_are_found_and_plain_numbers_left(spark):
    told = {"Write to john.doe [at] example.com today": "john.doe [at] example.com", "Please call 020 7946 0123 today": "020 7946 0123"}
    texts = [*told, *corpus()]
    found = personal_spans(spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("text AS doc_id", "text")).collect()
    added = {r.doc_id: [r.doc_id[s.start:s.stop] for s in r.added] for r in found}
    assert {t: added[t] for t in told} == {t: [s] for t, s in told.items()}
    assert sum(map(len, added.values())) <= len(told) + 8


def test_many_numbers_in_one_text(spark):
    text = "é " + " x ".join(f"{i:05}.1.1.1" for i in range(100_000))
    row = personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s) for s in row.base] == brute_force(text)


def test_all_examples_teach_and_a_few_others_do_not_pass(spark, monkeypatch):
    seen = []
    fit = GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda trees, rows: seen.append(rows.filter("label = 1").count()) or fit(trees, rows))
    texts = spark.range(24_000).selectExpr("id AS doc_id", """IF(id % 600 = 0, concat('Order 1234 5678 9012 ', 1000 + id % 7, ' came'),
        concat('User ', translate(cast(id AS string), '0123456789', 'abcdefghij'), ' paid with 4111 1111 1111 1111 today')) AS text""")
    added = personal_spans(texts).selectExpr("sum(size(base))", "sum(size(added))").first()
    assert 11_000 < seen[0] < 13_000
    assert added[0] >= 23_960 and added[1] == 0
