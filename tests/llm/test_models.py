"""Trained operators by what they learn, and embeddings against all pairs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerlens.llm import language, lattice_links, piece_lattice, quality
from ledgerlens.llm.vocabulary import read_ranks


def sentence(rnd, vocabulary, n=40):
    return " ".join(rnd.choice(vocabulary) for _ in range(n))


def test_language_is_learned(spark):
    rnd = random.Random(2)
    speech = {"en": ["the", "with", "thing", "every"], "de": ["der", "nicht", "über", "schön"]}
    rows = [(n, sentence(rnd, speech[k]), k) for n in range(150) for k in speech]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, "every thing with the", "en"), (2, "nicht über der schön", "de"), (3, None, "und"), (4, "12 %!", "und"), (5, "", "und")]
    got = language.identify(spark.createDataFrame(new, "doc_id long, text string, score string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {n: k for n, _, k in new} and all(0 <= r.score <= 1 for r in got)
    empty = spark.createDataFrame([], "text string, lang string")
    assert language.learn(empty) is None


def test_equal_texts_are_sampled_once(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(language.ByteNetwork, "train", lambda self, rows, labels: sizes.append(len(rows)))
    rows = [(f"text number {'x' * n}", "en") for n in range(200)] + [("the same text", "en")] * 3000
    language.learn(spark.createDataFrame(rows, "text string, lang string"), sample=300)
    assert sizes == [201]


def test_quality_is_learned(spark):
    rnd = random.Random(3)
    good, bad = ["plain", "words", "of", "prose"], ["plain***", "words%%%", "of&&&"]
    rows = [(n, sentence(rnd, bad if n % 3 == 0 else good), int(n % 3 > 0)) for n in range(300)]
    weights = quality.learn(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    new = [(1, "prose of words"), (2, "new*** terms%%%"), (3, None), (4, "")]
    got = {r.doc_id: r.score for r in quality.score(spark.createDataFrame(new, "doc_id long, text string"), weights).collect()}
    assert got[1] > 0.7 > 0.3 > got[2] and got[3] == got[4]


def test_lattice_sums_all_segmentations():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258}
    model = piece_lattice.PieceLattice(ranks)
    p = {int(k).to_bytes(8, "little").rstrip(b"\0"): math.exp(s) for k, s in zip(model.keys, model.scores)}
    a, b, c = (p[x] for x in (b"a", b"b", b"c"))
    want = (a * b * c + p[b"ab"] * c + a * p[b"bc"] + p[b"abc"]) * math.exp(model.end)
    scores, counts = model.run(pa.array([b"abc", b"zz"]), expect=True)
    assert math.isclose(math.exp(scores[0]), want) and math.isclose(counts[model.keys == ord("z")][0], 2)


def test_lattice_has_long_and_word_initial_pieces():
    ranks = {bytes([b]): b for b in range(256)} | {b" ab": 256, b"ab": 257, b"bcabcabcab": 258, b" abcabcabcabc": 259, b" c": 260}
    model = piece_lattice.PieceLattice(ranks)
    share = math.exp(model.scores[:-1][model.keys == ord("a")][0]) * (100 + ranks[b"a"])

    def plain(word, at=0):
        arcs = [(p, p) for p in ranks if p[:1] != b" "] + [(p, p[1:]) for p in ranks if p[:1] == b" " and len(p) > 1 and not at]
        return 1.0 if at == len(word) else sum(
            share / (100 + ranks[p]) * plain(word, at + len(x)) for p, x in arcs if word.startswith(x, at))

    words = [b"abcabcabcabc", b"cab", b"", b"abcabcabcab"]
    scores, counts = model.run(pa.array(words), expect=True)
    assert np.allclose(np.exp(scores), [plain(w) * 0.25 for w in words], rtol=1e-9, atol=0)
    assert counts[-5:].sum() > 1


def test_likelihood_counts_match_a_plain_count(spark):
    rnd = random.Random(4)
    texts = [sentence(rnd, ["The", "cat", "sat", "on", "é", f"w{n}"], 20) for n in range(40)] + [None, "", "cat " * 9]
    rows = [(n, t, n % 4 == 1) for n, t in enumerate(texts)]
    known = Counter()
    cut = {n: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for n, t, _ in rows}
    for n, _, held_out in rows:
        known.update([] if held_out else cut[n])
    total, kinds = sum(known.values()), len(known)
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    for common in (100_000, 3):
        for r in piece_lattice.likelihood(docs, read_ranks(), common=common).collect():
            w = cut[r.doc_id]
            base = sum(math.log10((known[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in w)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(known[x] > 0 for x in w), total)
            assert math.isclose(r.base_score, base) and r.score < 0


def test_shuffled_and_repeated_documents_keep_their_own_scores(spark):
    rows = [(n, "cat " * (n % 50 + 1), n % 4 == 1) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(7).dropDuplicates()
    got = piece_lattice.likelihood(docs.union(docs.where("doc_id = 7")), read_ranks()).collect()
    assert len(got) == 401 and all(r.n_tokens == r.doc_id % 50 + 2 and r.held_out == (r.doc_id % 4 == 1) for r in got)


def test_embeddings_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((8, 64))
    x = np.concatenate([c + draw.standard_normal((30, 64)) * 0.22 for c in centres] + [centres[:1]] * 5).astype(np.float32)
    rows = [(n, v.tolist(), n % 2) for n, v in enumerate(x)]
    odd = [None, [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [float("inf")] * 64]
    rows += [(1000 + n, v, 0) for n, v in enumerate(odd)] + [(2000, x[0].tolist(), None)]
    got = {r.vec_id: r for r in lattice_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    same = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    links = same.sum(axis=1) - 1
    found = np.array([got[n].n_links for n in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum() > 1000
    assert all(r.n_links == 0 and r.kept for n, r in got.items() if n >= 1000)


def test_embeddings_of_different_lengths_never_link(spark):
    rows = [(n, [1.0] * (8 if n % 2 else 16) + [n / 1000] * 8, 0) for n in range(8)]
    got = lattice_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(n, 3, n % 2) for n in range(8)}
