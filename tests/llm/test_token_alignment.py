"""Token alignment against the tokenizers' own output and a byte-by-byte count of links."""

import hashlib
from collections import Counter

import pytest

from archspark.llm import jobs, token_alignment

TEXTS = ["Hello world, hello token", "  two  spaces \n and\ttabs ", None, "", " ", "<|endoftext|> <s> é \U0001F642 日本語", "a▁b", "don't 12345 stop",
         "\n", "x" * 30_000, "Hello world, hello token", "naïve naïveté 's 're"]


def own_alignment(texts):
    """Rows as the operator gives them, by listing the owner of every byte on both sides."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    byte_level = Tokenizer.from_file(jobs.byte_vocabulary())
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=jobs.piece_model())
    rows, count = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            rows.append((0, 0, [], []))
            continue
        a, b = byte_level.encode(" " + text, add_special_tokens=False), pieces.encode(text)
        plain = [token_bytes(t) for t in a.tokens]
        other = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        assert b"".join(plain) == b"".join(other) == (" " + text).encode()
        owner_a, owner_b = ([k for k, t in enumerate(side) for _ in t] for side in (plain, other))
        links = sorted(set(zip(owner_a, owner_b)))
        groups, x, y = [], 0, 0
        for k in range(len(owner_a)):
            if k + 1 == len(owner_a) or owner_a[k] != owner_a[k + 1] and owner_b[k] != owner_b[k + 1]:
                groups.append(",".join(map(str, a.ids[x:owner_a[k] + 1])) + "|" + ",".join(map(str, b[y:owner_b[k] + 1])))
                x, y = owner_a[k] + 1, owner_b[k] + 1
        ids = [(a.ids[i], b[j]) for i, j in links]
        count.update(ids)
        rows.append((len(a.ids), len(b), groups, ids))
    best: Counter = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(groups), len(ids), sum(count[p] == best[p[1]] for p in ids), sum(count[p] for p in ids),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if ids else "") for n_a, n_b, groups, ids in rows]


def token_bytes(token):
    """Bytes of a token as byte-level vocabularies write it."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    values = {c: b for b, c in names.items()}
    return bytes(values[c] for c in token)


@pytest.mark.parametrize("slice_pairs", [10, 4_000_000])
def test_alignment_equals_a_count_by_bytes(spark, monkeypatch, slice_pairs):
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", slice_pairs)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' AS pairs", "1 AS n_a").repartition(3)
    aligned = token_alignment.align_documents(docs, jobs.byte_vocabulary(), jobs.piece_model())
    rows = sorted(token_alignment.link_strengths(aligned).collect())
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r[c] for c in names) for r in rows] == own_alignment(TEXTS)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_documents(docs, jobs.byte_vocabulary(), jobs.piece_model())
    assert token_alignment.link_strengths(aligned).count() == 0
