"""The Jaccard join against a comparison of all pairs, on small made-up texts with odd rows."""

from __future__ import annotations

import random

import pytest

from staykit.llm.shingle_join import part_keys, shingle_set, similar_documents

SCHEMA = "doc_id long, text string, root string, set_key long, n_shingles string"  # with names the operator also uses


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [shingles(r[1], size) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    first = {}
    for x, r in zip(label, rows):
        if r[0] is not None:
            first[x] = min(r[0], first.get(x, r[0]))
    return sorted(str((r[0], len(s), first.get(x))) for r, s, x in zip(rows, sets, label))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for n in (4, 9, 12, 20, 40, 90, 200, 300):
        text = " ".join(rng.choices(words, k=n))
        texts += [text, text.upper(), *(edited(rng, text, rng.randint(0, 1 + n // 25)) for _ in range(12)),
                  text + " more", "less " + text]
    chain = texts[-1]
    for _ in range(12):  # each text resembles the one before, but not the first
        chain = edited(rng, chain, 4)
        texts.append(chain)
    odd = [None, None, "", " \n ", "one", "one", "one two", "again " * 5000, "ÉÉ é", texts[0]]
    made = [(i + 1, t, "x", 1, "y") for i, t in enumerate(rng.sample(texts, len(texts)) + odd)]
    return made + [made[3], (None, texts[5], None, None, None), (None, "apart", None, None, None), (None,) * 5]


@pytest.mark.parametrize("size, percent, block_shingles", [(3, 90, 1 << 18), (3, 90, 500), (5, 80, 1 << 18), (2, 50, 900)])
def test_components_equal_a_comparison_of_all_pairs(spark, rows, size, percent, block_shingles):
    made = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = similar_documents(made, size, percent, block_shingles).collect()
    assert sorted(str(tuple(r)) for r in got) == expected(rows, size, percent)


@pytest.mark.parametrize("percent", [50, 80, 90, 99])
def test_similar_sets_share_a_part(percent):
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(2, 400)
        text = " ".join(str(rng.random()) for _ in range(n))
        a, b = (shingle_set(t.encode(), 1) for t in (text, edited(rng, text, rng.randint(1, 1 + n // 10))))
        b = b[:len(b) - rng.randint(0, len(b) // 20)]
        shared = len(set(a.tolist()) & set(b.tolist()))
        if 100 * shared >= percent * (len(a) + len(b) - shared):
            assert set(part_keys(a, percent).tolist()) & set(part_keys(b, percent).tolist())


def test_no_documents_give_no_components(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
