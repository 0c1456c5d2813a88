"""Phrases whose words keep company: frequent word sequences, scored by how surprising they are.

Every occurrence of a phrase begins at some word, so the phrases below a word form a
tree of the texts' suffixes, cut off at the longest phrase length. The suffixes are
partitioned by their first words: a first word that begins too many suffixes for one
group's budget is extended by the next word, and if that is not enough by all words.
Each group sorts its suffixes, walks them as the subtrees they spell, and reads each
phrase's count from the totals of the leaves below it. No group needs another one.

A phrase can only be frequent if its words and its pairs of neighbouring words are.
A first pass counts these by hash slots, and a bitmap of fixed greatest size tells
the second pass where suffixes may end early. Two words in one slot only let a
suffix grow longer than needed; the counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staykit.llm.common import in_bitmap, slot_bitmap, stored

WORDS_AT_ONCE = 1 << 19  # words that are numbered and counted together
TEXT_AT_ONCE = 1 << 21  # bytes that are split into words together
BYTES_A_SLOT, MOST_SLOT_BITS = 48, 29
BYTES_A_GROUP, GROUP_SUFFIXES = 1 << 23, 1 << 21  # the text behind a group, and the suffixes that may begin alike in one
BREAKS = bytes.maketrans(b".,;:!?\r\v\f\t", b"\n" * 9 + b" ")
STEP = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """Numbers words in the order in which they are first asked for; a break is 0 and no word is -1."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self) - 1
        return code


def word_codes(text: bytes, codes: _Codes) -> Iterator[np.ndarray]:
    """The numbers of a text's words, with 0 where a piece ends, in bounded parts."""
    start = 0
    while start < len(text):
        end = start + TEXT_AT_ONCE
        if end < len(text):
            stops = [at for at in (text.find(c, end) for c in b" \n") if at >= 0]
            end = min(stops, default=len(text))
        words = text[start:end].replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(codes.__getitem__, words), np.int32, len(words))
        yield numbers[numbers >= 0]
        start = end


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes], np.ndarray]]:
    """``lang, codes, words, hashes`` for up to about a batch of texts or ``WORDS_AT_ONCE`` words of one language."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            codes, parts, size = _Codes({b"": -1, b"\n": 0}), [], 0
            for at in (langs == lang).nonzero()[0]:
                text = batch.column("text")[int(at)].as_py().lower().translate(BREAKS)
                for part in [*word_codes(text, codes), np.zeros(1, np.int32)]:
                    parts.append(part)
                    size += len(part)
                if size >= WORDS_AT_ONCE:
                    yield lang, *_joined(lang, codes, parts)
                    codes, parts, size = _Codes({b"": -1, b"\n": 0}), [], 0
            if size:
                yield lang, *_joined(lang, codes, parts)


def _joined(lang: str, codes: _Codes, parts: list[np.ndarray]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    words = list(codes)[1:]
    seed = xxhash.xxh32_intdigest(lang.encode())
    return np.concatenate(parts), words, np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)


def _first_hashes(codes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each position: the hash of its word, that of the word and the next one, and whether a next one exists."""
    one = hashes[codes]
    two = one.copy()
    two[:-1] = (one[:-1] * STEP) ^ (one[1:] >> np.uint64(7)) * (STEP << np.uint64(1) | np.uint64(1))
    pair = np.zeros(len(codes), bool)
    pair[:-1] = (codes[:-1] > 0) & (codes[1:] > 0)
    return one, two * STEP, pair


def _slot_counts(bits: int):
    shift = np.uint64(64 - bits)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, _, hashes in _numbered(batches):
            one, two, pair = _first_hashes(codes, hashes)
            slots, n = np.unique(np.concatenate([one[codes > 0], two[pair]]) >> shift, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(n)], ["slot", "n"])
    return count


def _suffixes(bits: int, frequent: np.ndarray, heavy: np.ndarray, most_words: int):
    """Distinct suffixes with their counts, the part of them that chooses the group, and its hash.

    A row with an empty suffix carries the number of all words.
    """
    shift = np.uint64(64 - bits)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words, hashes in _numbered(batches):
            one, two, pair = _first_hashes(codes, hashes)
            slot_one, slot_two = one >> shift, two >> shift
            starts = (codes > 0) & in_bitmap(frequent, slot_one)
            goes_on = pair & in_bitmap(frequent, slot_two)
            at = starts.nonzero()[0]
            suffix = np.zeros((len(at), most_words), np.int32)
            suffix[:, 0] = codes[at]
            open_ = np.ones(len(at), bool)
            for k in range(1, most_words):
                open_ &= goes_on[np.minimum(at + k - 1, len(codes) - 1)]
                suffix[open_, k] = codes[at[open_] + k]
            order = np.lexsort(suffix.T[::-1])
            suffix, at = suffix[order], at[order]
            new = np.ones(len(at), bool)
            new[1:] = (suffix[1:] != suffix[:-1]).any(axis=1)
            first = new.nonzero()[0]
            n = np.diff(np.append(first, len(at)))
            suffix, at = suffix[first], at[first]

            depth = np.where(np.isin(slot_one[at], heavy), np.where(np.isin(slot_two[at], heavy) & pair[at], most_words, 2), 1)
            route = one[at]
            for k in range(1, most_words):
                deeper = depth > k
                route[deeper] = (route[deeper] * STEP) ^ hashes[suffix[deeper, k]]
            # Words may hold the two lowest characters; \0 separates words, so that a phrase sorts just before its extensions.
            names = [w.replace(b"\1", b"\1\2").replace(b"\0", b"\1\1") for w in words]
            spelt = [b"\0".join([names[c] for c in row if c]) for row in suffix.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(n) + 1), pa.string()), pa.array([b"", *spelt], pa.binary()),
                 pa.array([most_words, *depth.tolist()], pa.int32()), pa.array([0, *route.view(np.int64).tolist()], pa.int64()),
                 pa.array([int((codes > 0).sum()), *n.tolist()], pa.int64())], ["lang", "suffix", "depth", "route", "n"])
    return cut


def _subtrees(min_count: int, most_words: int):
    """Walks sorted suffixes as a tree and emits each node with the total of its leaves.

    Nodes above the part of a suffix that chose its group have further leaves in other
    groups: they are emitted whatever their total here.
    """
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, path, totals, depth = None, [], [0] * (most_words + 1), 0
        out: list[tuple[str, bytes, int]] = []

        def close(keep: int) -> None:
            for k in range(len(path), keep, -1):
                if totals[k] >= min_count or k < depth:
                    out.append((lang, b" ".join(path[:k]).replace(b"\1\1", b"\0").replace(b"\1\2", b"\1"), totals[k]))
                totals[k - 1] += totals[k]
                totals[k] = 0

        def rows() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(
                (pa.string(), pa.binary(), pa.int64()))], ["lang", "phrase", "n"])
            out.clear()
            return made

        for batch in batches:
            for name, suffix, deep, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "suffix", "depth", "n"))):
                if not suffix:
                    out.append((name, b"", n))
                    continue
                words, same = suffix.split(b"\0"), 0
                if name == lang:
                    while same < min(len(words), len(path)) and words[same] == path[same]:
                        same += 1
                close(same)
                lang, path, depth = name, words, deep
                totals[len(words)] += n
            if out:
                yield rows()
        close(0)
        if out:
            yield rows()
    return walk


def phrase_counts(docs: DataFrame, min_count: int = 100, most_words: int = 5,
                  group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to ``most_words`` words that occur ``min_count`` times or more.

    The words of ``phrase`` are separated by spaces. The empty phrase carries the number
    of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(MOST_SLOT_BITS, max(16, (size // BYTES_A_SLOT).bit_length()))
    slots = stored(texts.mapInArrow(_slot_counts(bits), "slot long, n long").groupBy("slot")
                   .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrase-slots")
    frequent = slot_bitmap(slots, bits)
    heavy = slots.where(F.col("n") > group_suffixes).select("slot").toPandas()["slot"].to_numpy(np.uint64)

    groups = size // BYTES_A_GROUP + 1
    nodes = (texts.mapInArrow(_suffixes(bits, frequent, heavy, most_words),
                              "lang string, suffix binary, depth int, route long, n long")
             .withColumn("group", F.pmod("route", F.lit(groups))).repartition(groups, "group")
             .sortWithinPartitions("lang", "suffix")
             .mapInArrow(_subtrees(min_count, most_words), "lang string, phrase binary, n long"))
    return (nodes.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, min_count: int = 100, most_words: int = 5, top: int = 2000,
                 closed_percent: int = 100, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Candidates have two words or more and occur ``a >= min_count`` times. A cut splits a
    candidate into parts that occur ``l`` and ``r`` times; its score is 1000 times the
    ratio of ``a`` to what independent parts among ``n`` words would give, rounded down.
    The cut with the lowest score counts, the earliest of equal ones. A candidate goes if
    a longer one that contains it has at least ``closed_percent`` of its occurrences.

    Texts are lower-cased (ASCII only); no phrase crosses a sentence mark or a line break.
    Null texts have no words, a null language counts as ``und``, repeated rows count
    again, and an empty table gives no rows. Other columns are ignored.
    """
    counts = stored(phrase_counts(docs, min_count, most_words, group_suffixes), "phrase-counts")
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    found = (counts.where("phrase <> ''").withColumn("w", F.split("phrase", " ")).where(F.size("w") > 1)
             .select("lang", "phrase", "w", F.col("n").alias("a")))

    shorter = F.explode(F.array(F.expr("slice(w, 1, size(w) - 1)"), F.expr("slice(w, 2, size(w) - 1)")))
    inside = (found.where(F.size("w") > 2).select("lang", "a", shorter.alias("w"))
              .groupBy("lang", F.array_join("w", " ").alias("phrase")).agg(F.max("a").alias("longer")))
    open_ = (found.join(inside, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < closed_percent * F.col("a"))))

    cuts = (open_.withColumn("k", F.explode(F.expr("sequence(1, size(w) - 1)")))
            .withColumns({"first": F.array_join(F.expr("slice(w, 1, k)"), " "),
                          "rest": F.array_join(F.expr("slice(w, k + 1, size(w))"), " ")}))
    parts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
             .join(total, "lang"))
    exact = {c: f"cast({c} as decimal(17,0))" for c in ("a", "words", "l", "r")}
    score = F.expr(f"({exact['a']} * {exact['words']} * 1000) div ({exact['l']} * {exact['r']})")
    scored = (parts.groupBy("lang", "phrase", "a", F.col("words").alias("n"))
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
