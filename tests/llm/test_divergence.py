"""Source divergences against a plain-Python count, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from staykit.llm import divergence
from staykit.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, n long, p long, docs string"  # with names the operator also uses
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, min_docs, top_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        text, lang, source = (v or "" for v in row[:3])
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        all_counts = sum((counts[g] for g in counts if g[0] == lang), Counter())
        p, q = shares(counts[lang, source]), shares(all_counts)
        pairs = []
        for other in (s for g, s in counts if g == lang and s != source):
            o = shares(counts[lang, other])
            pairs.append((-sum((p[t] - o[t]) ** 2 // (p[t] + o[t]) for t in kept), other.encode()))
        terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode()) for t in kept
                 if counts[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
            out |= {(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)}
    return out


def test_divergences_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["a", "Be", "eightlet", "ninelette", "sixteenletterswd", "seventeenletters1x", "überlänge" * 3, "中文",
             "x" * 40, "y" * 39 + "Z", "don't", "a1b", "é", "ÿ", "\U0001F600"]
    rows = [(" ".join(rng.choices(words, weights=range(1, 16), k=rng.randint(0, 40))), rng.choice(["en", "fr", None]),
             rng.choice(["s0", "s0", "s1", "é", None]), 1, 2, "x") for _ in range(120)]
    rows += [(None, "en", "silent", 1, 2, "x"), ("", "zz", "s0", 1, 2, "x"), ("once", "zz", "s1", 1, 2, "x"),
             ("a " * 5000, "en", "s1", 1, 2, "x"), *[rows[0]] * 5, (None,) * 6]
    made = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in source_divergence(made, min_docs=4, top_terms=3).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 4, 3)


def test_counts_are_the_same_in_smaller_slices(monkeypatch):
    texts = [b"one two one", b"", b"two three", b"one " * 200, b"a-very-long-term-of-many-parts seventeenletters1"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "fr", "en", "en", "fr"], "source": ["a", "b", "a", "c", "b"],
                                        "text": texts, "size": pa.array(map(len, texts), pa.int32())})

    def totals():
        sums = Counter()
        for part in divergence._count_batches([batch, batch.slice(0, 0)]):
            for row in part.to_pylist():
                sums[row["lang"], row["source"], row["term"]] += row["n"] + 1000 * row["docs"]
        return sums

    whole = totals()
    monkeypatch.setattr(divergence, "TEXT_AT_ONCE", 10)
    assert totals() == whole and whole["en", "c", b"one"] == 1200 and whole["en", "a", b"two"] == 2002


def test_no_documents_give_no_divergence(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
