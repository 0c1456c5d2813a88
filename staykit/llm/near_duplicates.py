"""Near-duplicate documents by SimHash and tiled exact comparison of fingerprints.

A text's fingerprint has 64 bits; each is 1 if it is set in over half of the
text's shingle hashes. Fingerprints within ``max_bits`` differing bits are
linked, and linked documents form components.

Every pair of fingerprints is covered, tile by tile. A tile holds the
fingerprints with the same population counts in their four 16-bit quarters.
Two values that differ in at most ``max_bits`` bits have population counts
that differ by at most ``max_bits`` in sum, so only such tile pairs are
compared (exclusive-or and bit count in numpy) and all others are skipped.

Copies are folded before anything is compared: only distinct fingerprints are
dealt to tiles. A tile returns its links as stars around local roots, never as
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.llm.common import as_bytes, free_names, sorted_groups, stored, words_of
from staykit.llm.components import connected_components

HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, ASCII letters lower-cased; 0 without words."""
    words = words_of(text.lower() if text else None)
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), 42)
    n = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        end = min(n, start + HASHES_AT_ONCE)
        columns = [words[start + i:end + i] for i in range(shingle_words)]
        hashes = np.fromiter((digest(s, 42) for s in map(b" ".join, zip(*columns))), "<u8", end - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, text_key, simhash`` for every row; ``text_key`` is a hash of the whole text."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(values.view(np.int64))],
                ["doc_id", "text_key", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       as_bytes("text").alias("text")).mapInArrow(
        compute, "doc_id long, text_key long, simhash long")


def _visits(max_bits: int) -> np.ndarray:
    """Differences in quarter counts within the radius, one of each opposite pair."""
    span = range(-max_bits, max_bits + 1)
    return np.array([d for d in product(span, repeat=4)
                     if sum(map(abs, d)) <= max_bits and d > (0, 0, 0, 0)], np.int64).reshape(-1, 4)


def _deal(max_bits: int):
    """Sends each fingerprint to its own tile and, as a visitor, to the tiles within reach."""
    moves = _visits(max_bits)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, HASHES_AT_ONCE // 8):
                prints = batch.column(0).slice(start, HASHES_AT_ONCE // 8).to_numpy()
                quarters = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int64)
                reach = quarters[:, None, :] + moves[None, :, :]
                row, move = ((reach >= 0) & (reach <= 16)).all(axis=2).nonzero()
                places = np.concatenate([quarters, reach[row, move]]) @ np.array([4913, 289, 17, 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places.astype(np.int32)), pa.array(np.arange(len(places)) >= len(prints)),
                     pa.array(np.concatenate([prints, prints[row]]))], ["tile", "visitor", "simhash"])
    return deal


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(max_bits: int):
    """Links within a tile, and between it and its visitors, as stars."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in sorted_groups(batches, "tile"):
            visitor = tile.column("visitor").to_numpy()
            prints = tile.column("simhash").to_numpy()
            prints = np.concatenate([prints[~visitor], prints[visitor]]).view(np.uint64)
            own = len(prints) - int(visitor.sum())
            root = np.arange(len(prints))
            rows = max(1, PAIRS_AT_ONCE // max(1, len(prints)))
            for start in range(0, own, rows):
                near = np.bitwise_count(prints[start:min(own, start + rows), None] ^ prints[None, :]) <= max_bits
                a, b = near.nonzero()
                a += start
                linked = a != b
                if linked.any():
                    a, b = root[a[linked]], root[b[linked]]
                    root = _roots(len(prints), a, b)[root]
            member = (root != np.arange(len(prints))).nonzero()[0]
            if len(member):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[member].view(np.int64)), pa.array(prints[root[member]].view(np.int64))],
                    ["a", "b"])
    return compare


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every row's fingerprint and component of near-duplicates.

    Returns ``doc_id, text_key, simhash, component_id, kept``, one row per row
    of ``docs``. ``component_id`` is the smallest ``doc_id`` reachable over
    links, null if the whole component has null ids. ``kept`` marks the rows
    that stand for their component: those with its smallest id (and, for equal
    ids, its smallest text key); a repeated row repeats its mark. Null and blank
    texts have fingerprint 0 and are linked like any other. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    prints = rows.groupBy("simhash").agg(first.alias("first"))
    tiles = (prints.select("simhash").mapInArrow(_deal(max_bits), "tile int, visitor boolean, simhash long")
             .repartition("tile").sortWithinPartitions("tile"))
    roots = connected_components(tiles.mapInArrow(_compare(max_bits), "a long, b long"))
    components = prints.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first", F.coalesce("root", "simhash").alias("root"))
    firsts = components.groupBy("root").agg(F.min("first").alias("first"))
    labels = components.select("simhash", "root").join(firsts, "root").select("simhash", "first")
    return rows.join(labels, "simhash").select(
        "doc_id", "text_key", "simhash", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (F.col("text_key") == F.col("first.text_key"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row left of each component of near-duplicates, columns unchanged."""
    own_id, own_key, kept_id, kept_key = free_names(docs, "own_id", "own_key", "kept_id", "kept_key")
    kept = near_duplicates(docs, shingle_words, max_bits).where("kept").select(
        F.col("doc_id").alias(kept_id), F.col("text_key").alias(kept_key)).distinct()
    keyed = docs.withColumns({own_id: F.col("doc_id").cast("long"), own_key: F.xxhash64("text")})
    same = F.col(own_id).eqNullSafe(F.col(kept_id)) & (F.col(own_key) == F.col(kept_key))
    return keyed.join(kept, same, "left_semi").dropDuplicates([own_id, own_key]).select(*docs.columns)
