"""Where a source's vocabulary differs from its language's, and from every other source's.

Terms are runs of ASCII letters and non-ASCII characters, ASCII letters lower-cased.
They are counted in numpy, in buckets by length: a term of up to 8 bytes is packed
into one uint64 and one of up to 16 into two, which are radix-sorted and counted by
runs; longer terms are sorted as bytes, one bucket for each length. A packed term
keeps its documents' order while it is sorted, so the same run also tells in how
many documents the term occurs.

Each language keeps the terms of at least ``min_docs`` of its documents. Smoothed
shares of these terms, as whole numbers in billionths, are compared by the
triangular divergence ``(p - q)^2 / (p + q)``, in exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.llm.common import stored

TEXT_AT_ONCE = 1 << 23  # bytes of text whose terms are sorted together
CELLS_AT_ONCE = 1 << 21
BILLION = 1_000_000_000

IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by uint64 ``keys``, least significant key first, 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in (0, 16, 32, 48):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(keys: list[np.ndarray], order: np.ndarray, doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """First row, length and distinct documents of each run of equal keys and group; rows of a key are in document order."""
    new = np.ones(len(order), bool)
    new_doc = np.ones(len(order), bool)
    doc, group = doc[order], group[order]
    new[1:] = group[1:] != group[:-1]
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    new_doc[1:] = new[1:] | (doc[1:] != doc[:-1])
    first = new.nonzero()[0]
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(new_doc.astype(np.int64), first)


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """``terms, groups, counts, documents`` of each length bucket; ``groups`` of the texts must not fall."""
    text = np.frombuffer(b"\0".join([b"", *texts, b"\0" * 16]).lower(), np.uint8)
    inside = IN_TERM[text]
    edges = np.diff(inside.view(np.int8)).nonzero()[0] + 1
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    group = groups[doc] if len(doc) else doc

    def packed(at: np.ndarray, size: np.ndarray) -> np.ndarray:
        word = np.zeros(len(at), np.uint64)
        for i in range(8):
            word = (word << np.uint64(8)) | np.where(size > i, text[np.minimum(at + i, len(text) - 1)], 0).astype(np.uint64)
        return word

    for low, high in ((0, 8), (8, 16)):
        at = ((lengths > low) & (lengths <= high)).nonzero()[0]
        if len(at):
            keys = [packed(starts[at] + i, lengths[at] - i) for i in range(low, -1, -8)]  # last word first
            first, n, docs = _runs(keys, radix_order(keys), doc[at], group[at])
            letters = np.stack([k[first] for k in keys[::-1]], axis=1).astype(">u8").tobytes()
            width = 8 * len(keys)
            yield ([letters[i:i + width].rstrip(b"\0") for i in range(0, len(letters), width)],
                   group[at][first], n, docs)
    for length in np.unique(lengths[lengths > 16]):
        at = (lengths == length).nonzero()[0]
        terms = np.array([text[s:s + length].tobytes() for s in starts[at]], f"S{length}")
        first, n, docs = _runs([terms], np.argsort(terms, kind="stable"), doc[at], group[at])
        yield terms[first].tolist(), group[at][first], n, docs


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        known = sorted(set(names))
        code = {name: i for i, name in enumerate(known)}
        codes = np.array([code[n] for n in names], np.int64)
        order = np.argsort(codes, kind="stable")
        sizes = np.cumsum(batch.column("size").to_numpy()[order])
        cuts = np.searchsorted(sizes, np.arange(1, sizes[-1] // TEXT_AT_ONCE + 1) * TEXT_AT_ONCE) if len(sizes) else []
        for rows in np.split(order, np.unique(cuts).astype(np.int64)):
            texts = [batch.column("text")[int(i)].as_py() for i in rows]
            if not any(texts):
                continue
            for terms, group, n, docs in count_terms(texts, codes[rows]):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([known[g][0] for g in group], pa.string()),
                    "source": pa.array([known[g][1] for g in group], pa.string()),
                    "term": pa.array(terms, pa.binary()), "n": pa.array(n, pa.int64()), "docs": pa.array(docs, pa.int64())})


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (n + 2) / (total + 2 terms)), exact for counts of any size."""
    part = F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"),
                           (total + 2 * terms).cast("decimal(20,0)"))
    return (part + 1).cast("long")


def _pair_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the divergences between any two sources of a language, over the terms of one task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            rows = batch.filter(pa.array(langs == lang))
            base = np.array(rows.column("base")[0].as_py(), np.int64)
            total = sums.setdefault(lang, np.zeros((len(base), len(base)), np.int64))
            step = max(1, CELLS_AT_ONCE // len(base))
            for start in range(0, rows.num_rows, step):
                part = rows.slice(start, step)
                shares = np.tile(base, (part.num_rows, 1))
                at, share = part.column("at"), part.column("share")
                shares[np.repeat(np.arange(part.num_rows), at.value_lengths().to_numpy()),
                       at.flatten().to_numpy()] = share.flatten().to_numpy()
                for i in range(len(base)):
                    p = shares[:, i:i + 1]
                    total[i] += ((p - shares) ** 2 // (p + shares)).sum(axis=0)
    for lang, total in sums.items():
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(row), "i": pa.array([i] * len(row), pa.int32()),
                                              "j": pa.array(range(len(row)), pa.int32()), "value": row})


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    Part ``pair`` compares the source with every other source of the language, over
    all kept terms. Part ``term`` lists up to ``top_terms`` terms that the source uses
    more than its language does. Ranks start at 1 with the highest value; ties go to
    the lower ``item`` in byte order. Null columns count as empty text, repeated rows
    as further documents. A language without kept terms has only zeros in ``pair``;
    an empty table gives no rows. Columns other than ``text``, ``lang`` and ``source`` are ignored.
    """
    empty = F.lit("")
    texts = docs.select(F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"),
                        F.coalesce("text", empty).cast("binary").alias("text")).withColumn("size", F.length("text"))
    counts = texts.mapInArrow(_count_batches, "lang string, source string, term binary, n long, docs long")
    by_term = Window.partitionBy("lang", "term")
    kept = stored(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                  .withColumns({"docs": F.sum("docs").over(by_term), "lang_n": F.sum("n").over(by_term)})
                  .where(F.col("docs") >= min_docs).drop("docs"), "source-terms")

    langs = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = stored(texts.select("lang", "source").distinct().join(langs, "lang", "left")
                     .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                     .na.fill(0, ["terms", "lang_total", "total"]), "source-totals")

    shares = kept.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    typical = (shares.withColumn("q", q).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                       F.expr("(p - q) * (p - q) div (p + q)").alias("value")))

    base = sources.where("terms > 0").groupBy("lang").agg(F.array_sort(F.collect_list(F.struct(
        "source", _share(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("share")))).alias("all"))
    rows = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("uses")).join(base, "lang")
            .select("lang", F.col("all.share").alias("base"), F.col("uses.p").alias("share"),
                    F.transform("uses", lambda u: (F.array_position(F.col("all.source"), u["source"]) - 1).cast("int"))
                    .alias("at")))
    sums = (rows.mapInArrow(_pair_sums, "lang string, i int, j int, value long").where("i <> j")
            .groupBy("lang", "i", "j").agg(F.sum("value").alias("value")).join(base, "lang")
            .select("lang", F.col("all.source")[F.col("i")].alias("source"),
                    F.col("all.source")[F.col("j")].alias("item"), "value"))
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = (sources.select("lang", "source").join(others, "lang").where("source <> item")
             .join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = typical.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(ranked)
