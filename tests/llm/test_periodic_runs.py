"""Runs against a test of every start and period, over word sequences made up for the tests."""

import random

from ledgerlens.llm.periodic_runs import periodic_runs, runs_of


def plain(words, least=2):
    """All runs, by comparing the words with themselves shifted by every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        k = 0
        while k < len(words) - q:
            end = k
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - k >= q and end + q - k >= least:
                stretch = words[k:end + q]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                    found[k, q] = end + q
            k = end + 1
    return found


def test_every_run_is_found():
    rnd = random.Random(2)
    for _ in range(600):
        words = [rnd.randrange(rnd.choice([1, 2, 3, 8])) for _ in range(rnd.randrange(40))]
        assert runs_of(words) == plain(words)


def test_documents_match_a_plain_scan(spark):
    rnd = random.Random(4)
    texts = [None, "", " \n", "one", "a\x0bb " * 6, "same " * 4000, "same " * 4000, "é x " * 5, "a b c d e f a b c d e f", "a b c d e a b c d e"]
    for n in range(120):
        part = [f"w{rnd.randrange(rnd.choice([2, 5, 400]))}" for _ in range(rnd.randrange(1, 30))]
        rest = [f"w{rnd.randrange(400)}" for _ in range(60)]
        texts.append(" ".join(rest[:n % 40] + (part * 9)[:rnd.randrange(100)] + rest[20:] + part * rnd.choice([1, 2, 3])))
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 4000, 1)] if words == [b"same"] * 4000 else sorted((k, e - k, q) for (k, q), e in plain(words, 12).items())
        runs.sort(key=lambda r: (r[0], r[2]))
        assert [tuple(r) for r in rows[n].runs] == runs
        gone = {i for k, length, q in runs for i in range(k + q, k + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert (rows[n].n_words, rows[n].kept) == (len(words), None if text is None else kept)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id string, text string"
    assert periodic_runs(spark.createDataFrame([], schema)).count() == 0
    assert [r.n_words for r in periodic_runs(spark.createDataFrame([(None, "a b"), (None, "a b")], schema)).collect()] == [2, 2]
