"""Benchmark decontamination: documents that contain a benchmark item, whole or nearly.

A document is read in windows as long as the item. Each window gets a SimHash of
its five-word shingles. A multi-index over the items' fingerprints returns every
item within a given number of bits, and an exact comparison of weighted shingles
(each weighs as often as it occurs) decides.

A window that shares no shingle with an item has similarity 0 to it. So only
windows that line up one shared shingle of item and document are hashed; no
window that could pass is left out.

The benchmark is a query set, dealt with in blocks of bounded size, so each
broadcast is bounded however large the benchmark grows. All texts are searched
whole, in lower case and without ASCII punctuation.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat
from string import punctuation

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.llm.common import as_bytes, free_names, words_of

ITEMS_PER_BLOCK = 5_000
BYTES_PER_BLOCK = 32 << 20
PUNCTUATION = punctuation.encode()
FOUND = "items array<long>, similarities array<double>, starts array<long>, lengths array<long>"


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return words_of(text.decode("utf-8", "replace").lower().encode().translate(None, PUNCTUATION))


def simhash(shingles: Counter) -> int:
    """The weighted majority of 64 hash bits."""
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.fromiter(shingles.values(), np.int64, len(shingles)) @ bits
    return int.from_bytes(np.packbits(2 * ones > shingles.total(), bitorder="little").tobytes(), "little")


def weighted_shingles(words: list[bytes], length: int) -> Counter:
    """Shingles of ``length`` words and their counts; shorter texts are one shingle."""
    if len(words) <= length:
        return Counter([tuple(words)] if words else [])
    return Counter(zip(*(words[i:] for i in range(length))))


class HammingIndex:
    """All stored fingerprints within ``radius`` bits of a query, none missed.

    The 64 bits are cut into blocks. Of two values within the radius, some block
    differs in at most ``radius // blocks`` bits, so the values stored near each
    of the query's blocks are a complete candidate set.
    """

    def __init__(self, prints: np.ndarray, radius: int, blocks: int = 7):
        self.prints, self.radius = prints.astype(np.uint64), radius
        cuts = [64 * i // blocks for i in range(blocks + 1)]
        self.blocks = [(a, b - a) for a, b in zip(cuts, cuts[1:])]
        self.near = []
        for shift, width in self.blocks:
            values = (self.prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
            members = np.zeros((1 << width, len(prints)), bool)
            members[values.astype(int), np.arange(len(prints))] = True
            flips = [sum(1 << b for b in c) for n in range(radius // blocks + 1) for c in combinations(range(width), n)]
            reach = np.zeros_like(members)
            for flip in flips:
                reach |= members[np.arange(1 << width) ^ flip]
            self.near.append(np.packbits(reach, axis=1))

    def within(self, value: int) -> np.ndarray:
        """Places of the stored fingerprints within the radius of ``value``."""
        found = np.bitwise_or.reduce([near[(value >> shift) & ((1 << width) - 1)]
                                      for near, (shift, width) in zip(self.near, self.blocks)])
        places = np.unpackbits(found, count=len(self.prints)).nonzero()[0]
        return places[np.bitwise_count(self.prints[places] ^ np.uint64(value)) <= self.radius]


class ItemSearch:
    """Finds the items of one benchmark block in texts."""

    def __init__(self, items: list[tuple[int, bytes]], shingle_words: int, similarity: float, radius: int):
        self.length, self.similarity = shingle_words, similarity
        split = [(i, plain_words(t)) for i, t in items]
        self.items = [(i, w) for i, w in split if w]
        self.shingles = [weighted_shingles(w, shingle_words) for _, w in self.items]
        self.vocabulary = {w: n for n, w in enumerate({w for _, words in self.items for w in words})}
        self.places = defaultdict(list)  # of each shingle: item, word offset
        for n, (_, words) in enumerate(self.items):
            for at in range(max(1, len(words) - shingle_words + 1)):
                self.places[tuple(words[at:at + shingle_words])].append((n, at))
        self.short = sorted({len(s) for s in self.places if len(s) < shingle_words})
        self.index = HammingIndex(np.array([simhash(s) for s in self.shingles], np.uint64), radius)

    def seeds(self, words: list[bytes]) -> list[tuple[int, tuple]]:
        """Places in ``words`` of shingles that some item has."""
        known = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words)) >= 0
        found = []
        for length in (*self.short, self.length):
            if len(words) >= length:
                run = np.logical_and.reduce([known[i:len(words) - length + 1 + i] for i in range(length)])
                found += [(at, s) for at in run.nonzero()[0].tolist()
                          if (s := tuple(words[at:at + length])) in self.places]
        return found

    def find(self, text: bytes) -> list[tuple[int, float, int, int]]:
        """``item, similarity, first word, words`` of the best window for each item found."""
        words = plain_words(text)
        windows = {(max(0, min(at - offset, len(words) - len(self.items[n][1]))), len(self.items[n][1]))
                   for at, shingle in self.seeds(words) for n, offset in self.places[shingle]}
        best: dict[int, tuple[float, int, int]] = {}
        for start, size in sorted(windows):
            window = weighted_shingles(words[start:start + size], self.length)
            for n in self.index.within(simhash(window)).tolist():
                item = self.shingles[n]
                score = (window & item).total() / (window | item).total()
                if score >= self.similarity and score > best.get(n, (0.0,))[0]:
                    best[n] = (score, start, min(size, len(words) - start))
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame) -> list[list[tuple[int, bytes]]]:
    """The benchmark's items (``item_id, text``) in blocks of bounded rows and bytes.

    Items without a word cannot occur and are left out; equal rows count once.
    """
    blocks: list[list[tuple[int, bytes]]] = [[]]
    size = 0
    items = benchmark.where("item_id is not null and text is not null").select(
        "item_id", as_bytes("text").alias("text")).distinct().orderBy("item_id", "text")
    for row in items.toLocalIterator():
        if len(blocks[-1]) >= ITEMS_PER_BLOCK or size > BYTES_PER_BLOCK:
            blocks.append([])
            size = 0
        blocks[-1].append((row.item_id, bytes(row.text)))
        size += len(row.text)
    return [b for b in blocks if b]


def found_items(benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                radius: int = 20) -> list[Column]:
    """For each benchmark block, a struct column of the items found in ``text``.

    Two texts with a weighted similarity of 0.8 differ in about 10 of 64 bits,
    with a deviation of 3; the default radius leaves more than three deviations.
    """
    def column(items: list[tuple[int, bytes]]) -> Column:
        @F.pandas_udf(FOUND)
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            search = ItemSearch(items, shingle_words, similarity, radius)
            for texts in batches:
                found = [list(zip(*search.find(t))) or [()] * 4 for t in texts]
                yield pd.DataFrame([[list(c) for c in f] for f in found],
                                   columns=["items", "similarities", "starts", "lengths"])
        return find(as_bytes("text"))

    return [column(block) for block in benchmark_blocks(benchmark)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """``doc_id, item_id, similarity, start_word, n_words``: every item found in every document.

    One row per row of ``docs`` and item, for the most similar window (the first
    of equals). Null and blank texts contain nothing; clean documents have no
    row. An empty table or benchmark gives an empty result.
    """
    parts = [docs.select("doc_id", column.alias("found")).where(F.size("found.items") > 0)
             for column in found_items(benchmark, **options)]
    if not parts:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, similarity double, start_word long, n_words long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    rows = found.select(F.col("doc_id").cast("long"), F.explode(F.arrays_zip(
        "found.items", "found.similarities", "found.starts", "found.lengths")).alias("f"))
    return rows.select("doc_id", F.col("f.items").alias("item_id"), F.col("f.similarities").alias("similarity"),
                       F.col("f.starts").alias("start_word"), F.col("f.lengths").alias("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, columns unchanged."""
    kept, (found,) = docs, free_names(docs, "found")
    for column in found_items(benchmark, **options):
        kept = kept.withColumn(found, column).where(F.size(F.col(found)["items"]) == 0).select(*docs.columns)
    return kept
