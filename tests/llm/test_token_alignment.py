"""Aligned tokens against a plain pairing of both tokenizers' whole encodings, over texts made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment as ta


@pytest.fixture(scope="module")
def tools():
    return ta.Tokenizers.read()


def test_pieces_merge_like_one_pass():
    rnd = random.Random(3)
    for _ in range(200):
        a, b = (np.array(sorted(rnd.sample(range(400), rnd.choice([0, 1, 7, 200]))), np.int64) for _ in range(2))
        for width in (1, 3, 64):
            i, j = ta.common_ends(a, b, width)
            assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


@cache
def whole_encoder():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], ta.BYTE_VOCABULARY))
    found.encode_special_tokens = True
    return found


def plain(text, tools):
    """Groups of token ids, from both tokenizers' encodings of the whole text."""
    if not text:
        return []
    whole = (" " + text).encode()
    a, b = whole_encoder().encode(" " + text, add_special_tokens=False).ids, tools.b.encode(text)
    cut = []
    for ids, (data, first) in ((a, tools.a_bytes), (b, tools.b_bytes)):
        parts = [data[first[i]:first[i + 1]].tobytes() for i in ids]
        if b"".join(parts) != whole:
            return []
        cut.append(dict(zip(np.cumsum([len(p) for p in parts]).tolist(), range(1, len(ids) + 1))))
    groups, i, j = [], 0, 0
    for end in sorted(cut[0].keys() & cut[1].keys()):
        groups.append((a[i:cut[0][end]], b[j:cut[1][end]]))
        i, j = cut[0][end], cut[1][end]
    return groups


def test_alignment_matches_plain_pairing(spark, tools):
    rnd = random.Random(5)
    parts = ["ab", " ", "  ", "\n", "\t", "x1", "'s", "été", "!", "\x1c", " the", " internationalization", " ", "　 ", "日本語", "<s>",
             "<|endoftext|>", "🙂", "  x", "é ", "” a", "\x85 b", "12345"]
    texts = [None, "", " ", "▁ kept out", "a ▁", "é " * 3000, "9" * 5000, "same words", "same words"]
    texts += ["".join(rnd.choice(parts) for _ in range(rnd.choice([1, 5, 60]))) for _ in range(300)]
    groups = [plain(t, tools) for t in texts]
    documents, best = Counter(), defaultdict(int)
    for g in groups:
        documents.update({(a, b) for left, right in g for a in left for b in right})
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(texts)], "doc_id long, text string, block string, pairs int").repartition(5)
    rows = {r.doc_id: r for r in ta.aligned_tokens(docs, tools).collect()}
    assert len(rows) == len(texts)
    written = [";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in g) for g in groups]
    assert [rows[n].groups for n in range(len(texts))] == written
    for n, g in enumerate(groups):
        links = [(a, b) for left, right in g for a in left for b in right]
        assert (rows[n].n_a, rows[n].n_b) == (sum(len(left) for left, _ in g), sum(len(right) for _, right in g))
        assert (rows[n].n_groups, rows[n].n_links) == (len(g), len(links))
        assert rows[n].n_best == sum(documents[p] == best[p[0]] for p in links)
        assert rows[n].count_sum == sum(documents[p] for p in links)


def test_empty_table_and_missing_ids(spark, tools):
    schema = "doc_id long, text string"
    assert ta.aligned_tokens(spark.createDataFrame([], schema), tools).count() == 0
    rows = ta.aligned_tokens(spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], schema), tools, digest=True).collect()
    assert sorted((r.n_a, r.count_sum, len(r.groups)) for r in rows) == [(0, 0, 0), (2, 4, 64), (2, 4, 64)]
