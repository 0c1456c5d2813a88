"""Documents whose word n-gram sets overlap: an exact Jaccard join by blocked sparse products.

Let each distinct n-gram set be a row of a sparse 0/1 matrix. The product of this matrix
with its transpose holds every overlap. It is computed block by block: overlap counts
are accumulated over the columns that two rows share, and pairs whose overlap is below
the least that their two sizes allow are discarded.

Only sets that can be similar share a block. Sets of similarity ``s`` differ in at most
``(1 - s) / (1 + s)`` of their summed sizes, so if the hash range is cut into more parts
than that, they agree on all of some part. Sets that agree on a part, directly or through
others, form a group, and groups are compared apart from each other.

Equal sets are folded beforehand. A group too large for one block is dealt to several,
each with the same few pivots, which join what belongs together. Only the sets that
this leaves outside their group's largest component then meet the group's other
blocks. So a huge group of near copies costs little more than its size, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.llm.common import as_bytes, in_bitmap, slot_bitmap, sorted_groups, stored, words_of
from staykit.llm.components import connected_components

HASHES_AT_ONCE = 1 << 16
BLOCK_SHINGLES = 1 << 18  # shingles of a block, unless one set alone has more
PIVOTS = 8
SPARE_PARTS = 8  # one part in so many may be left out of a set's keys
MOST_SLOT_BITS = 29  # of the bitmaps that tell which parts and texts are compared: 64 MB
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word n-grams, ASCII letters lower-cased."""
    words = words_of(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    n = max(1, len(words) - shingle_words + 1)
    parts = []
    for start in range(0, n, HASHES_AT_ONCE):
        columns = [words[start + i:min(n, start + HASHES_AT_ONCE) + i] for i in range(min(shingle_words, len(words)))]
        parts.append(np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns))), np.uint64)))
    return parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def _level(size: int) -> int:
    """The step of a geometric scale (3/2) on which a set of ``size`` lies."""
    level, top = 0, 8
    while top < size:
        level, top = level + 1, top * 3 // 2
    return level


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; similar sets that differ have at least one in common.

    The number of parts follows from the largest size on the set's level. A set also
    takes part on the levels of the larger sets that may resemble it. There are more parts
    than needed, and as many may be left out: those with the fewest n-grams, as unrelated
    sets often agree on an empty part or on one common n-gram. Parts of one size are left out
    or kept together, so of the parts on which two similar sets agree, both keep at least one.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * MIX, dtype=np.uint64)])
    keys = [np.zeros(0, np.uint64)]
    for level in range(_level(len(hashes)), _level(len(hashes) * 100 // percent) + 1):
        top = 8
        for _ in range(level):
            top = top * 3 // 2
        differences = 2 * top * (100 - percent) // (100 + percent)
        if not differences:  # sets as small as this are similar only if they are equal
            continue
        spare = 2 + differences // SPARE_PARTS
        parts = differences + 1 + spare
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        cuts = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
        sizes = np.diff(cuts)
        used = sizes >= np.partition(sizes, spare)[spare]
        place = np.arange(parts, dtype=np.uint64) * np.uint64(64) + np.uint64(level)
        keys.append((((sums[cuts[1:]] - sums[cuts[:-1]]) ^ (place * MIX)) * MIX)[used])
    return np.concatenate(keys)


def _profiles(shingle_words: int, percent: int):
    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, parts = [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(hashes))
                keys.append(xxhash.xxh64_intdigest(hashes.tobytes()))
                parts.append(part_keys(hashes, percent).view(np.int64) if len(hashes) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(np.array(keys, np.uint64).view(np.int64)),
                 pa.array(sizes, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "set_key", "n_shingles", "parts"])
    return profile


def _slot_bits(rows: DataFrame) -> int:
    """The size of a bitmap of which ``rows`` fill a sixteenth at most, as a power of two."""
    return min(MOST_SLOT_BITS, 4 + max(12, rows.count().bit_length()))


def _shared_parts(shared: np.ndarray, bits: int):
    """The parts whose slot is in the bitmap ``shared``: all that several sets have, and few others."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts")
            owner = np.repeat(batch.column("set_key").to_numpy(), parts.value_lengths().to_numpy())
            part = parts.flatten().to_numpy()
            found = in_bitmap(shared, part & ((1 << bits) - 1))
            yield pa.RecordBatch.from_arrays([pa.array(owner[found]), pa.array(part[found])], ["set_key", "part"])
    return keep


def _sets(shingle_words: int, wanted: np.ndarray):
    """The n-gram sets of the texts whose slot is in the bitmap ``wanted``; no other text leaves its task."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in in_bitmap(wanted, batch.column("slot").to_numpy()).nonzero()[0].tolist():
                hashes = shingle_set(batch.column("text")[at].as_py(), shingle_words)
                yield pa.RecordBatch.from_arrays([batch.column("text_key").slice(at, 1), pa.array([hashes.tobytes()], pa.binary())],
                                                 ["text_key", "shingles"])
    return read


def overlapping(keys: np.ndarray, sets: list[np.ndarray], rows: np.ndarray, percent: int) -> np.ndarray:
    """For each set the least key that it reaches over links of ``rows`` to any set, all of one block.

    One row of the sparse product at a time: the postings of its columns, counted.
    """
    sizes = np.array([len(s) for s in sets])
    column, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    column, doc = column[order], doc[order]
    label = np.arange(len(sets))
    for row in rows:
        low, high = np.searchsorted(column, sets[row]), np.searchsorted(column, sets[row], side="right")
        n = high - low
        postings = doc[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        overlap = np.bincount(postings, minlength=len(sets))
        near = ((100 + percent) * overlap >= percent * (sizes[row] + sizes)).nonzero()[0]
        if len(near) > 1:
            found = np.unique(label[near])
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, label, keys)
    return least[label]


def _compare(percent: int):
    """Links of a block as stars. Rows marked ``seeks`` are compared with all others."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in sorted_groups(batches, "block"):
            keys, first = np.unique(block.column("set_key").to_numpy(), return_index=True)
            sets = [np.frombuffer(block.column("shingles")[int(i)].as_py(), np.uint64) for i in first]
            seeking = np.unique(block.filter(block.column("seeks")).column("set_key").to_numpy())
            least = overlapping(keys, sets, np.searchsorted(keys, seeking), percent)
            linked = least != keys
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(least[linked])], ["a", "b"])
    return compare


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links within the blocks of ``set_key, shingles, seeks, block``."""
    return (rows.select("set_key", "shingles", "seeks", "block").repartition("block").sortWithinPartitions("block")
            .mapInArrow(_compare(percent), "a long, b long"))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``
    consecutive words is ``percent`` hundredths or more. A text with fewer words is one
    n-gram. Null and blank texts have none and are linked with nothing. ``component_id``
    is the smallest ``doc_id`` that links reach, the row's own included; null ids are passed over, and
    it is null if there is no other. Repeated rows count as further documents. Other columns are ignored.
    Sets count as equal if their 64-bit hashes are.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), as_bytes("text").alias("text"))
    rows = stored(texts.mapInArrow(_profiles(shingle_words, percent),
                                   "doc_id long, text_key long, set_key long, n_shingles long, parts array<long>"), "shingle-sets")

    least = stored(rows.select("set_key", F.explode("parts").alias("part")).groupBy("part")
                   .agg(F.min("set_key").alias("b"), F.max("set_key").alias("last")).where("b < last").drop("last"), "shared-parts")
    bits = _slot_bits(least)
    shared = slot_bitmap(least.select(F.pmod("part", F.lit(1 << bits)).alias("slot")), bits)
    parts = rows.select("set_key", "parts").mapInArrow(_shared_parts(shared, bits), "set_key long, part long")
    groups = stored(connected_components(parts.join(least, "part").select(F.col("set_key").alias("a"), "b")), "set-groups")

    first = F.min(F.struct("text_key", "doc_id")).alias("first")
    members = stored(rows.select("set_key", "doc_id", "text_key", "n_shingles")
                     .join(groups.withColumnRenamed("node", "set_key"), "set_key")
                     .groupBy("set_key", "root").agg(first, F.max("n_shingles").alias("n"))
                     .select("set_key", "root", "n", "first.*"), "set-members")
    bits = _slot_bits(members)
    slot = F.pmod(F.xxhash64("text_key", "doc_id"), F.lit(1 << bits)).alias("slot")
    wanted = slot_bitmap(members.select(slot), bits)
    sizes = members.groupBy("root").agg(F.count("*").alias("sets"), F.ceil(F.sum("n") / block_shingles).alias("blocks"))
    members = members.join(sizes, "root").select(
        "set_key", "text_key", "root", "blocks",
        (F.pmod(F.xxhash64("set_key"), F.ceil(F.col("sets") / PIVOTS)) == 0).alias("pivot"))
    sets = stored(texts.select("text_key", slot, "text").mapInArrow(_sets(shingle_words, wanted), "text_key long, shingles binary")
                  .join(members, "text_key").dropDuplicates(["set_key"]).drop("text_key"), "compared-sets")

    home = F.pmod(F.xxhash64(F.lit(1), "set_key"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = sets.withColumns({"seeks": F.lit(True), "place": F.explode(F.when(F.col("pivot"), every).otherwise(F.array(home)))})
    links = stored(_links(dealt.withColumn("block", F.xxhash64("root", "place")), percent), "set-links")

    split = sets.where("blocks > 1")
    if not split.isEmpty():
        found = connected_components(links)
        named = stored(split.join(found.select(F.col("node").alias("set_key"), F.col("root").alias("component")), "set_key", "left")
                       .withColumn("component", F.coalesce("component", "set_key")), "split-sets")
        largest = (named.groupBy("root", "component").agg(F.count("*").alias("sets"))
                   .groupBy("root").agg(F.max(F.struct("sets", "component"))["component"].alias("largest")))
        named = named.join(largest, "root").withColumn("seeks", F.col("component") != F.col("largest"))
        # The sets outside the largest component fill as few lines as they can. Each line meets every block of its group.
        lines = named.where("seeks").groupBy("root").agg(
            F.ceil(F.sum(F.length("shingles")) / (8 * block_shingles)).alias("lines"))
        named = named.join(lines, "root")
        own = named.where("seeks").withColumns({"row": F.pmod(F.xxhash64(F.lit(2), "set_key"), "lines"), "place": F.explode(every)})
        others = named.withColumns({"seeks": F.lit(False), "place": home, "row": F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("lines") - 1))})
        columns = ["set_key", "shingles", "seeks", F.xxhash64("root", "row", "place").alias("block")]
        links = links.unionByName(_links(own.select(*columns).unionByName(others.select(*columns)), percent))

    roots = connected_components(links).withColumnRenamed("node", "set_key")
    labelled = rows.drop("parts", "text_key").join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    firsts = labelled.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return labelled.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))
