"""Corpus operators against plain recomputations over small texts made up for the tests."""

import hashlib
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, disclosure, mixing, near_copies, repeated_passages, token_trees
from ledgerlens.llm.vocabulary import read_ranks

COLUMNS = "doc_id long, text string, lang string, source string, size long, node string, row string"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark, texts, first=0, schema=COLUMNS):
    """Documents with extra columns named like the operators' own."""
    rows = [(n, t, "en", "ab"[n % 2] if n % 5 else None, 1, "n", "r") for n, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, schema)


def words(seed, n, kinds=4000):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(kinds)}" for _ in range(n)]


ODD = [None, "", " \n\t", "one", "One two\x0bthree", "é" * 30000, "9" * 20000, "same words " * 400, "same words " * 400]


def test_repeated_passages_match_a_plain_scan(spark):
    shared = words(1, 70)
    texts = [" ".join(words(n, 60) + shared[n:] + words(n + 50, 30)) for n in range(5)] + [" ".join(shared), *ODD]
    got = {r.doc_id: r for r in repeated_passages.without_repeats(table(spark, texts)).collect()}
    first = {}
    for n, t in enumerate(texts):
        w = (t or "").encode().split()
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), n) < n:
                gone.update(range(k, k + 50))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[n].n_words, got[n].n_removed, got[n].kept_sha256) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert got[5].n_removed == 70


def test_near_copies_match_all_pairs(spark):
    texts = list(ODD)
    for family in range(6):
        base = words(100 + family, 200)
        for copy in range(8):
            new = list(base)
            for _ in range(copy * 2):
                new[random.Random(family * 100 + copy).randrange(200)] = f"x{copy}"
            texts.append(" ".join(new).upper() if copy == 3 else " ".join(new))
    sets = []
    for t in texts:
        w = (t or "").lower().split() if (t or "").isascii() else [t]
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_copies.near_copies(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {n: (len(sets[n]), group[n], group[n] == n) for n in range(len(texts))}


def test_cut_families_lose_no_links(spark):
    texts = [" ".join(words(1, 300)[:300 - n] + words(n + 2, n)) for n in range(30)]
    docs = table(spark, texts).select("doc_id", "text")
    sketches = docs.mapInArrow(near_copies._sketches, "doc_id long, node long, n_shingles long, bands array<long>")
    whole = {(r.component, r.node) for r in near_copies.components(near_copies.links(docs, sketches, 85)).collect()}
    cut = {(r.component, r.node) for r in near_copies.components(near_copies.links(docs, sketches, 85, block=1000)).collect()}
    assert whole == cut and len(whole) > 20


def test_leaks_survive_few_edits_and_clean_texts_stay(spark):
    items = spark.createDataFrame([(1, " ".join(words(7, 40))), (2, None), (3, "short")], "item_id long, text string")
    item = " ".join(words(7, 40))
    changed = item.replace(item[50], "#", 1)[:-2] + "zz"
    texts = [f"été {item.upper()} end", f"start {changed}", " ".join(words(8, 90)), item[:60], *ODD]
    found = decontamination.leaks(table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1)}
    exact = next(r for r in found if r.doc_id == 0)
    assert exact.edits == 0 and texts[0][exact.start:exact.end] == item.upper()
    kept = decontamination.without_leaks(table(spark, texts), items)
    assert kept.columns == table(spark, []).columns and kept.count() == len(texts) - 2


def edits_to_fit(item, text):
    """The least edits that turn ``item`` into any piece of ``text``, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_equal_plain_edit_distance():
    rnd = random.Random(11)
    parts = ["-" * 30, "=" * 9, "ab" * 8, *(" ".join(words(n, 5)) for n in range(6))]
    items = ["".join(rnd.choices(parts, k=rnd.randrange(2, 6))) for _ in range(30)] + ["-" * 50, "ab" * 30]
    texts = []
    for n in range(80):
        piece = list(rnd.choice(items))
        for _ in range(rnd.randrange(8)):
            piece[rnd.randrange(len(piece))] = rnd.choice(["", "x", "--"])
        texts.append("".join(rnd.choices(parts, k=n % 3)) + "".join(piece) + "".join(rnd.choices(parts, k=n % 2)))
    index = decontamination.Items(list(enumerate(items)), 0.06)
    found = {}
    for text, item, edits, start, end in index.leaks(pa.array(texts)):
        assert edits_to_fit(items[item], texts[text][start:end]) == edits
        found[text, item] = min(edits, found.get((text, item), edits))
    want = {(t, i): edits_to_fit(item, text) for t, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {k: n for k, n in want.items() if n <= index.budget[k[1]]} and len(found) > 50


def test_shared_separator_lines_cost_little():
    item, other = " ".join(words(1, 20)), " ".join(words(2, 20))
    index = decontamination.Items([(1, item + "-" * 200), (2, "-" * 250)], 0.06)
    texts = pa.array([other + "-" * 100_000, item + "-" * 200, None, "-" * 100])
    begun = time.process_time()
    assert {(text, which) for text, which, *_ in index.leaks(texts)} == {(0, 1), (1, 0)}
    assert time.process_time() - begun < 20


def test_personal_data_and_telling_terms(spark):
    # The addresses and numbers are made up for the test.
    plain = ["1.2.3.4.5.6.7.8 a@b.co_d@e.fr 999.1.1.1", "4111 1111-1111 1111 5", "x 4111 1111 1111 1111", "+1 (017) 555-7713, +1+2",
             "x@" + "a." * 9000 + "b", *ODD]
    spans = {r.row.doc_id: r for r in disclosure.with_spans(table(spark, plain)).collect()}

    def at(n, kind):
        return [(s.start, s.end) for s in spans[n][kind]]

    assert at(0, "ip") == [(0, 7), (8, 15)] and at(0, "email") == [(16, 22), (22, 29)]
    assert at(1, "card") == [] and at(2, "card") == [(2, 21)] and at(3, "phone") == [(0, 17)] and at(4, "email") == [(0, 18003)]
    named = [f"{a * 4} {b * 5} Zorblax mail z@b.com {b * 6} was" for a, b in zip("abcdefgh", "bcdefghi")]
    texts = named + ["mail was other text here"] * 40
    clean = {r.doc_id: r.text for r in disclosure.sanitise(table(spark, texts)).collect()}
    assert clean[0] == "aaaa bbbbb  mail <email> bbbbbb was" and clean[20] == texts[20]


def test_long_lists_of_spans_match_a_plain_scan(spark):
    # The addresses are made up for the test.
    text = " ".join(f"é a{n}@b{n % 7}.com;" for n in range(1000))
    found = table(spark, [text]).select(disclosure.match_spans(F.col("text"), disclosure.PATTERNS["email"]).alias("s")).first().s
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    assert [(s.start, s.end, s.value) for s in found] == [(*m.span(), m.group()) for m in plain]


def filler(n):
    return " ".join(f"{'abcdefghij'[k % 10] * 3}{'klmnopqrst'[n]}{'abcdefghij'[k // 10] * 2}" for k in range(40))


def test_telling_terms_go_from_every_place(spark):
    # The names and addresses are made up for the test.
    far = [f"Zorblax {filler(n)} z@b.com {filler(n + 4)[:70]}" for n in range(4)]
    texts = [*far, "later ZORBLAX was met", *["some other text here"] * 2000]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(table(spark, texts)).collect()}
    assert not any("zorblax" in t.lower() for t in clean.values())
    assert clean[0].endswith(f"{filler(0)} <email> {filler(4)[:70]}") and clean[5] == texts[5]


def test_terms_of_rare_values_are_judged_by_repetition(spark):
    # The names and addresses are made up for the test.
    texts = [f"Quimby {filler(0)} q@b.com {filler(1)} Quimby {filler(2)} q@b.com", "once Hapax h@b.com here", *["some other text here"] * 2000]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(table(spark, texts)).collect()}
    assert "Quimby" not in clean[0] and f"{filler(0)} <email> {filler(1)}" in clean[0]
    assert clean[1] == "once Hapax <email> here"


def test_mix_meets_its_targets(spark):
    texts = [" ".join(words(n, 5 + n * 7 % 40)) for n in range(60)] + ODD
    docs = table(spark, texts).withColumn("source", F.when(F.col("doc_id") < 3, "a").when(F.col("doc_id") < 20, "b").when(F.col("doc_id") < 40, "c"))
    rows = mixing.mix(docs).collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        source = next(s for limit, s in ((3, "a"), (20, "b"), (40, "c"), (99, None)) if r.doc_id < limit)
        assert r.size == len(re.findall(WORD, texts[r.doc_id] or "")) and 0 <= r.taken <= 3 * r.size
        sizes[source], taken[source], target[source] = r.source_size, taken.get(source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert target["a"] == 3 * sizes["a"] and sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(rows) == sorted(mixing.mix(docs).collect())
    repeated = mixing.repetitions(docs).collect()
    assert sum(len(re.findall(WORD, r.text)) for r in repeated) == sum(taken.values())


def test_edited_trees_count_like_whole_texts():
    encoder, rnd = token_trees.Encoder(read_ranks()), random.Random(1)
    for _ in range(150):
        text = "".join(rnd.choice(["ab", " ", "  ", "\n", "x1", "'s", "é", "!", "\x1c", " the"]) for _ in range(rnd.choice([0, 3, 50, 300])))
        parts = token_trees.cut(text, 20)
        tree = token_trees.TokenTree(parts, [encoder.count(p) for p in parts])
        for _ in range(5):
            at, length = rnd.randint(0, len(text) + 2), rnd.choice([0, 1, 5, 100])
            put = "".join(rnd.choice(["a", " ", "\n", "!", "b "]) for _ in range(rnd.choice([0, 1, 3, 60])))
            tree.edit(at, length, put, encoder)
            text = text[:at] + put + text[min(at, len(text)) + length:]
            assert "".join(tree.segments) == text and tree.tokens[1] == encoder.count(text)


def test_edits_on_tables(spark):
    ranks = read_ranks()
    counted = token_trees.count_tokens(table(spark, ["some words here", *ODD]), ranks)
    edits = F.array(F.struct(F.lit(0).alias("start"), F.lit(2).alias("length"), F.lit("new ").alias("put")), F.lit(None))
    after = {r.doc_id: r for r in token_trees.apply_edits(counted.withColumn("edits", edits), ranks).collect()}
    assert after[0].text == "new me words here" and after[0].n_tokens == token_trees.Encoder(ranks).count(after[0].text)
    assert after[1].text == "new " and len(after) == len(ODD) + 1


@pytest.mark.parametrize("operator", [
    repeated_passages.without_repeats, near_copies.near_copies, mixing.mix, mixing.repetitions, disclosure.sanitise])
def test_empty_tables_and_missing_ids(spark, operator):
    assert operator(table(spark, [])).count() == 0
    missing = table(spark, ["a b", "a b", None]).withColumn("doc_id", F.lit(None).cast("long"))
    assert operator(missing).count() == 3
