"""The corpus operators over small tables made up for these tests, with nulls, empty texts and repeated rows."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from archspark.llm import fingerprints, jobs, line_dedup, mixing, personal_data, pieces, quality, shingle_join, token_totals, toxicity, web_archive

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
SCHEMA = "doc_id long, text string, lang string, source string, id string, n long"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [LONG, LONG, LONG.replace("twelve", "dozen"), None, "", "Hi", "  \n ", "x" * 50_000 + " " + LONG]
    return spark.createDataFrame([(i, t, "en", None if i == 5 else f"s{i % 2}", "a", 7) for i, t in enumerate(texts)], SCHEMA)


def by_id(df, column):
    return {r[0]: r[column] for r in df.collect()}


def test_similar_documents(docs):
    groups = by_id(shingle_join.similar_documents(docs, 4, 85), "component_id")
    assert groups == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 0}
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_fingerprint_edits(docs):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    k = len(LONG) // 4
    assert rows[0].edited_sha256 == hashlib.sha256((LONG[:-k] + LONG[:k]).encode()).hexdigest()
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1.0
    assert len(rows) == 8 and rows[3].n_chars == 0


def test_near_copies(docs):
    assert by_id(fingerprints.near_copies(docs), "copy_of") == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 0}


def test_mix_follows_targets(spark):
    rows = [(i, "word " * (i % 7 + 1), "en", "abc"[min(i % 6, 2)], "a", 1) for i in range(3000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), (3, 1, 2)).collect()
    for size in {r.source_size for r in mix}:
        part = [r for r in mix if r.source_size == size]
        assert abs(sum(r.taken for r in part) - part[0].target) <= 14
    assert all(r.taken <= 2 * r.size for r in mix)


def test_quality_measures(docs):
    rows = {r.doc_id: r for r in quality.rule_ledger(docs).collect()}
    assert (rows[0].n_words, rows[0].n_repeat_words, rows[3].n_words) == (14, 0, 0)
    ledger = quality.rule_ledger(docs)
    assert {r.rule: r.failed for r in quality.ablations(ledger, "v1").collect()}["few_words"] == 8


def test_token_totals_commit_once(spark, docs, tmp_path):
    store, model = str(tmp_path / "totals"), jobs.piece_model()
    signed = lambda sign: docs.selectExpr("source", "lang", f"{sign} AS sign", "text")
    added = token_totals.signed_counts(signed(1), model, "v1")
    assert token_totals.commit(store, "a", added) and not token_totals.commit(store, "a", added)
    assert sum(r.documents for r in token_totals.totals(spark, store, ["a", "b"]).collect()) == 8
    token_totals.commit(store, "b", token_totals.signed_counts(signed(-1), model, "v1"))
    assert token_totals.totals(spark, store, ["a", "b"]).count() == 0


def test_repeated_lines(docs):
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [rows[i].n_dropped for i in range(8)] == [0, 1, 1, 0, 0, 0, 0, 1]  # 7 has one word more than 0
    assert rows[0].text == LONG and rows[2].text == "" and rows[3].text is None and rows[5].text == "Hi"


def test_repeated_short_lines(spark):
    eleven = " ".join(LONG.split()[:11])
    texts = ["All rights reserved.\n\nred green blue black white\none two three four", "All  rights reserved.\n\nred green pink black white",
             "red green blue black white grey\none two three five\nAll rights kept.", eleven, eleven + " more", "zero " + LONG]
    docs = spark.createDataFrame([(i, t, "en", "s", "a", 1) for i, t in enumerate(texts)], SCHEMA)
    assert by_id(line_dedup.drop_repeated_lines(docs), "text") == {
        0: texts[0], 1: "", 2: "one two three five\nAll rights kept.", 3: eleven, 4: "", 5: texts[5]}


def test_toxicity_reads_disguised_words(spark):
    # Made-up posts; every third one holds an insult.
    rows = [(i, f"post number {'abcdefghij'[i % 10]} you idiot" if i % 3 == 0 else "a kind post about the sea", "en", "s", "a", 1)
            for i in range(300)] + [(900, "you 1d10t", "en", "s", "a", 1), (901, None, "en", "s", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    scores = by_id(toxicity.toxicity_scores(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic").filter("doc_id < 900")), "predicted")
    assert scores[900] == 1 and scores[901] == 0 and scores[1] == 0 and scores[3] == 1


def test_toxic_words_come_from_all_labelled_documents(spark):
    """Twenty made-up insults, each in 30 of 200,000 documents."""
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "IF(id % 6667 < 20, concat('you ', translate(cast(id % 6667 + 100 AS string), '0123456789', 'bcdfghjklm'), 'oz'), 'a kind day') AS text")
    labels = docs.selectExpr("doc_id", "int(text LIKE 'you%') AS toxic")
    scores = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id")
    assert scores.filter("predicted <> toxic").count() == 0


def test_labels_meet_words_instead_of_texts(spark):
    # Made-up posts; the last ones have no label.
    docs = spark.createDataFrame([(i, "Kind kind sea, kind day") for i in range(9)] + [(9, None)], "id long, text string")
    known = docs.filter("id < 8 AND pmod(crc32(CAST(CAST(id AS string) AS binary)), 5) <> 0").selectExpr("id", "0 AS toxic", "1 AS half")
    words = toxicity.labelled_words(docs, known)
    assert [tuple(r) for r in words.collect()] == [("kind sea day", 0, 1)] * known.count()
    assert "SortMergeJoin" in words._jdf.queryExecution().executedPlan().toString()


def test_toxic_words_across_disguises():
    # Made-up insults in disguise.
    words = {"idiot", "loser", "trottel", "imbécile"}
    known = {"you": 50, "a": 90, "are": 40, "the": 90, "close": 9, "loser": 2, "idiot": 3}
    counts = next(toxicity._letter_triples([pa.RecordBatch.from_arrays([pa.array(["you are a kind one, the sea is close"] * 9)], ["t"])]))
    triples = np.zeros(27**3, dtype=np.int64)
    triples[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    restorer = toxicity.Restorer(triples, words, known)
    read = lambda text: set().union(*(restorer.read(m[0]) for m in toxicity._DISGUISED(toxicity._plain(text))))
    for text, found in [("you are a l o s e r", {"loser"}), ("y o u l o s e r i d i o t", {"loser", "idiot"}), ("idio7", {"idiot"}),
                        ("idio+!", {"idiot"}), ("tr0ttél", {"trottel"}), ("1mbécile", {"imbécile"}),
                        ("idi" + "o" * 90 + "t", {"idiot"}), ("t h e c l o s e", set()), ("x1" * 50_000, set())]:
        assert read(text) == found, text[:40]


def test_personal_spans(spark):
    # Made-up contact data.
    text = "é mail a.b@mail.example.com or 10.0.0.256 or 10.0.0.1, card 4111 1111 1111 1111, call +1 (555) 555-0100."
    docs = spark.createDataFrame([(1, text, "en", "s", "a", 1), (2, None, "en", "s", "a", 1)], SCHEMA)
    rows = {r.doc_id: r for r in personal_data.span_digests(personal_data.personal_spans(docs)).collect()}
    found = [text[int(a):int(z)] for _, a, z in (s.split(":") for s in rows[1].spans.split(","))]
    assert found == ["a.b@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 555-0100"]
    assert rows[2].spans == ""


def test_encoding_equals_library(docs):
    with open(jobs.piece_model(), "rb") as f:
        tool = pieces.PieceEncoder(f.read())
    texts = [r.text or "" for r in docs.collect()] + ["  a\t\n b", "▁<s>é\U0001F642", "a" * 500]
    assert tool.encode(texts) == tool.library.encode(texts) and not any(map(tool.mismatches, texts))


def test_encoding_learns_a_word_once():
    with open(jobs.piece_model(), "rb") as f:
        tool = pieces.PieceEncoder(f.read())
    merge, learned = tool.merge, []
    tool.merge = lambda chunks: learned.extend(chunks) or merge(chunks)
    texts = ["the thing, thing; thing!", "", "thing?\nthing$$ thing\U0001F642", "thing thing"]
    assert tool.encode(texts) == tool.library.encode(texts)
    assert [c for c in learned if "thing" in c] == ["\u2581thing", "thing"]


def test_encoding_counts_mismatches(docs):
    assert set(by_id(pieces.encoding_digests(docs, jobs.piece_model()), "n_mismatched").values()) == {0}
    with open(jobs.piece_model(), "rb") as f:
        tool = pieces.PieceEncoder(f.read())
    tool.merge = lambda chunks: [[0] for _ in chunks]
    assert tool.encode([LONG, ""]) == tool.library.encode([LONG, ""])
    assert tool.mismatches(LONG) == len(LONG.split()) and tool.mismatches("") == 0


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "<p>é"), (2, "v", "<p>é"), (3, None, None)], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "w"), jobs.CAPTURED)
    records = web_archive.read_archive(spark, str(tmp_path / "w"))
    rows = {r.page_id: r for r in web_archive.describe_records(records).collect()}
    assert [(rows[i].record_type, rows[i].refers_to, rows[i].payload_bytes) for i in (1, 2, 3)] == [
        ("response", None, 5), ("revisit", 1, 5), ("response", None, 0)]
    assert spark.read.parquet(str(tmp_path / "w/payloads")).count() == 2
