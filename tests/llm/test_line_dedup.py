"""Line dedup against a plain search over all earlier lines, and on very long texts.  All lines are made up for this test."""

import random
import time

from archspark.llm import line_dedup


def one_word_away(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if abs(len(a) - len(b)) != 1:
        return False
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def repeats(texts):
    """Places of lines that repeat an earlier one or differ from one by a word."""
    seen, gone = [], set()
    for d, text in enumerate(texts):
        for k, line in enumerate(text.split("\n")):
            words = line.split()
            if words and any(words == s or len(words) >= len(s) and len(s) >= 5 and one_word_away(words, s)
                             or len(s) > len(words) >= 5 and one_word_away(words, s) for s in seen):
                gone.add((d, k))
            if words:
                seen.append(words)
    return gone


def test_same_lines_as_a_plain_search(spark):
    rng = random.Random(3)
    lines = [[rng.choice("abcdefgh") for _ in range(rng.choice([1, 3, 5, 6, 9, 11, 12, 13, 15, 16, 30, 300]))] for _ in range(60)]
    for base in lines[:40]:
        near = list(base)
        at = rng.randrange(len(near))
        near[at:at + 1] = rng.choice([["new"], [], [near[at], "more"]])
        lines.append(near)
    rng.shuffle(lines)
    texts = ["\n".join(" ".join(line) for line in lines[i:i + 5]) for i in range(0, len(lines), 5)] + ["", " \n\t", "a b c"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string, _dropped string")
    gone = repeats(texts)
    want = {i: "\n".join(line for k, line in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == want


def test_long_texts_take_seconds(spark):
    many = "\n".join(f"line number {i} of a very long text" for i in range(100_000))
    wide = " ".join(f"w{i % 977}" for i in range(100_000))
    docs = spark.createDataFrame([(0, many), (1, many), (2, wide), (3, wide + " end"), (None, many)], "doc_id long, text string")
    began = time.monotonic()
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert time.monotonic() - began < 120
    assert rows[1].text == "" and rows[1].n_dropped == 100_000 and rows[3].n_dropped == 1 and rows[2].text == wide and rows[None].text == many
