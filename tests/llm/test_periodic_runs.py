"""Periodic runs against a search through all periods, on small made-up texts."""

import random

from pyspark.sql import functions as F

from larkspur.llm.periodic_runs import find_periodic_runs, runs_of


def brute_force(words):
    found = []
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place + period - start
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(12, 2 * period) and not smaller:
                found.append((start, length, period))
            place += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rnd):
    """Random words with stretches repeated a few times, at times inside each other."""
    words = [f"w{rnd.randrange(rnd.choice([1, 2, 3, 5, 50]))}" for _ in range(rnd.randint(0, 60))]
    for _ in range(rnd.randint(0, 3)):
        at, period = rnd.randrange(len(words) + 1), rnd.randint(1, 12)
        words[at:at] = (words[at:at + period] * rnd.randint(2, 6))[:rnd.randint(1, 60)]
    return words


def test_runs_match_brute_force():
    rnd = random.Random(4)
    for _ in range(800):
        texts = [made_up_text(rnd) for _ in range(rnd.randint(1, 4))]
        found = runs_of([[w.encode() for w in t] for t in texts])
        assert [[tuple(r) for r in runs.tolist()] for runs in found] == [brute_force(t) for t in texts]


def test_whole_documents(spark):
    rnd = random.Random(5)
    texts = [" ".join(made_up_text(rnd)) for _ in range(60)]
    texts += [None, "", " \n\t ", "a" * 50_000, "word " * 30_000, "one two three\n" * 4, "é ß x y " * 7, "a b " * 5]
    rows = [(i // 2, text) for i, text in enumerate(texts)] + [(None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit("x"))
    got = sorted((r.doc_id is None, r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text)
                 for r in find_periodic_runs(docs).collect())
    expected = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else brute_force(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id is None, doc_id, len(words), runs,
                         " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(expected)


def test_no_documents(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
