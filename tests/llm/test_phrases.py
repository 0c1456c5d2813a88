"""Phrase counts and collocations against a plain-Python count, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from staykit.llm import phrases
from staykit.llm.phrases import collocations

SCHEMA = "text string, lang string, n long, phrase string, rank int"  # with names the operator also uses


def expected(rows, min_count, top, closed_percent):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(" ".join(words[i:j]) for i in range(len(words))
                                         for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        found = {tuple(p.split(" ")): a for p, a in f.items() if a >= min_count and " " in p}
        scored = []
        for words, a in found.items():
            if any(100 * b >= closed_percent * a and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                   for longer, b in found.items() if len(longer) > len(words)):
                continue
            score, k = min((1000 * a * total[lang] // (f[" ".join(words[:k])] * f[" ".join(words[k:])]), k)
                           for k in range(1, len(words)))
            scored.append((-score, -a, " ".join(words).encode(), f[" ".join(words[:k])], f[" ".join(words[k:])]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["the", "The", "of", "house", "river.", "stone,", "é", "a\x01b", "a\x01", "a\x00c", "a", "x y", "it's", "?", "\t"]
    texts = [rng.choice([" ", "  ", "\t"]).join(rng.choices(words, weights=range(15, 0, -1), k=rng.randint(0, 60)))
             for _ in range(150)]
    texts += ["again " * 3000, None, "", "one line\nanother line\r\nand a third", *[texts[0]] * 4]
    return [(t, rng.choice(["en", "fr", None]), 1, "x", 2) for t in texts] + [(None,) * 5]


@pytest.mark.parametrize("group_suffixes", [1 << 21, 60])
def test_collocations_equal_a_plain_count(spark, rows, group_suffixes):
    made = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in collocations(made, min_count=5, top=40, group_suffixes=group_suffixes).collect()]
    assert sorted(got) == expected(rows, 5, 40, 100)


def test_texts_are_numbered_alike_in_smaller_parts(monkeypatch):
    text = ("one two\nthree " * 50 + "four").encode()
    whole = np.concatenate(list(phrases.word_codes(text, phrases._Codes({b"": -1, b"\n": 0}))))
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", 7)
    parts = list(phrases.word_codes(text, phrases._Codes({b"": -1, b"\n": 0})))
    assert len(parts) > 20 and (np.concatenate(parts) == whole).all()


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
