"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context is a restaurant of the Chinese-restaurant process, whose customers
are the words seen after it. A new table there is a new customer of the parent
restaurant, which all contexts share and which itself rests on a uniform
distribution over the vocabulary and one unknown word. Gibbs sweeps re-seat the
customers of each word given all other seats; a text's probability is averaged
over several seatings.

A context is the whole previous word, so there are as many restaurants as words.
Everything that is kept for each word or context grows with the corpus and stays
distributed:

1. Tokens are dealt by word into slices, packed in arrays with their context,
   their document's place in its batch and whether they may be learnt from. Very
   frequent words are dealt by word and context, so none fills a slice.
2. The slices send what they count for each context, and for the whole corpus, to the
   tasks that add it up, and get the sums back.
3. A first pass over the slices draws seatings and adds up their tables in the same way.
4. A second pass draws the same seatings from the same seeds, and scores.
5. Each batch's documents add up what the slices found.

All steps are one query, in which each pass reads the same shuffled tokens: these are
by far the largest data, are written once and never move again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staykit.llm.common import as_bytes, words_of

BYTES_PER_SLICE = 8_000_000
DOCS_PER_BATCH = 8_192
SAMPLE_DOCS = 20_000
END = xxhash.xxh64_intdigest(b"\n", 0)  # no word is a line feed
SWEEPS, SAMPLES = 2, 3


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, 0) for w in words), np.uint64, len(words))


def _packed(values: np.ndarray) -> bytes:
    """An array's compressed bytes: the lowest of all numbers, then the next ones, as high ones are mostly zero."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch's word hashes (the end mark last), and each token's place among them and document."""
    split = pc.ascii_split_whitespace(pc.fill_null(pc.ascii_lower(texts), ""))
    doc = pc.list_parent_indices(split).to_numpy()
    coded = pc.list_flatten(split).dictionary_encode()
    names, real = coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy()
    if b"" in names:  # beside leading and trailing white space
        keep = real != names.index(b"")
        real, doc = real[keep], doc[keep]
    code = np.full(len(real) + len(texts), len(names), np.int32)
    code[np.arange(len(real)) + doc] = real
    return (np.append(_hash_words(names), np.uint64(END)), code,
            np.repeat(np.arange(len(texts), dtype=np.uint16), np.bincount(doc, minlength=len(texts)) + 1))


def _deal(slices: int, frequent: np.ndarray):
    """Packs each batch's tokens into one row for every slice, and its documents' ids into another."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for large in batches:
            for start in range(0, large.num_rows, DOCS_PER_BATCH):
                batch = large.slice(start, DOCS_PER_BATCH)
                names, code, doc = _tokens(batch.column("text"))
                learn = batch.column("learn").to_numpy(zero_copy_only=False)
                before = np.concatenate([code[-1:], code[:-1]])  # the last token is an end
                place = (names % np.uint64(slices)).astype(np.int32)[code]
                common = np.isin(names, frequent)[code]
                spread = (names >> np.uint64(32)) % np.uint64(slices)
                place[common] = (place[common] + spread.astype(np.int32)[before[common]]) % slices
                order = np.argsort(place, kind="stable")
                cuts = np.searchsorted(place[order], np.arange(slices + 1))
                for s, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        here = order[a:b]
                        own, at = np.unique(code[here], return_inverse=True)
                        contexts, context = np.unique(before[here], return_inverse=True)
                        yield _row(s, number, names[own], at.astype(_width(len(own))),
                                   (2 * context + learn[doc[here]]).astype(_width(2 * len(contexts))),
                                   np.bincount(doc[here], minlength=batch.num_rows), names[contexts])
                ids = batch.column("doc_id")
                yield _row(-1 - number % slices, number, np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()), learn,
                           np.bincount(doc), np.zeros(0, np.uint64))
                number += 1
    return deal


def _width(values: int) -> type:
    return np.uint16 if values <= 1 << 16 else np.uint32


PACKED = "slice int, batch long, names binary, code binary, context binary, sizes binary, contexts binary"
ASKED = "slice int, home int, keys binary, counts binary"
TOLD = "slice int, home int, step int, sums binary"
SUMS = ("batch long, tokens long, vocabulary long, score binary, base binary, unknown binary, "
        "ids binary, nulls binary, learn binary, sizes binary")


def _row(number: int, batch: int, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"slice": pa.array([number], pa.int32()), "batch": [batch]}
        | {n: pa.array([_packed(a)], pa.binary()) for n, a in zip(("names", "code", "context", "sizes", "contexts"), arrays)})


def _table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Rows as a table of a schema like those above."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], schema=pa.schema(fields))


def _numbered(names: list[np.ndarray], codes: list[bytes], step: int) -> tuple[np.ndarray, np.ndarray]:
    """One numbering of the names of all parts. Codes are ``step`` times a name's number, plus a rest that stays."""
    every, place = np.unique(np.concatenate(names), return_inverse=True)
    starts = np.cumsum([0, *map(len, names)])
    joined = []
    for start, part, code in zip(starts, names, codes):
        code = _unpacked(code, _width(step * len(part)))
        joined.append(place[start:][code // step] * step + code % step)
    return every, np.concatenate(joined)


def _by_home(keys: np.ndarray, homes: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by the task that adds them up, and where each task's begin."""
    home = (keys % np.uint64(homes)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    return order, np.searchsorted(home[order], np.arange(homes + 1))


def _ask(number: int, homes: int, totals: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Sends a slice's part of the corpus totals, and its counts for each context, to the tasks that add them up.

    Both have one line for each measure. The keys of totals are their places, those of contexts their hashes.
    """
    keys = np.concatenate([np.arange(totals.shape[1], dtype=np.uint64), contexts])
    values = np.concatenate([totals, counts], axis=1).astype(np.int64)
    order, cuts = _by_home(keys, homes)
    return _table(ASKED, [(number, home, _packed(keys[order[a:b]]), _packed(values[:, order[a:b]]))
                          for home, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b])


def _add_up(asked: DataFrame, step: int) -> DataFrame:
    """Sums over all slices; every slice gets those of the keys that it sent."""
    def add_up(table: pa.Table) -> pa.Table:
        keys = [_unpacked(k, np.uint64) for k in table["keys"].to_pylist()]
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        values = np.concatenate([_unpacked(v, np.int64).reshape(-1, len(k))
                                 for k, v in zip(keys, table["counts"].to_pylist())], axis=1)
        sums = np.array([np.bincount(at, v, len(every)) for v in values], np.int64)[:, at]
        ends = np.cumsum([0, *map(len, keys)])
        return _table(TOLD, [(number, home, step, _packed(sums[:, a:b])) for number, home, a, b in zip(
            table["slice"].to_pylist(), table["home"].to_pylist(), ends, ends[1:])])

    return asked.groupBy("home").applyInArrow(add_up, TOLD)


def _told(sums: pa.Table, step: int, homes: int, totals: int, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sums of what a slice sent in one step: corpus totals, and those of each context."""
    order, cuts = _by_home(np.concatenate([np.arange(totals, dtype=np.uint64), contexts]), homes)
    found = {r["home"]: r["sums"] for r in sums.to_pylist() if r["step"] == step}
    joined = np.concatenate([_unpacked(found[h], np.int64).reshape(-1, b - a)
                             for h, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b], axis=1)
    result = np.empty_like(joined)
    result[:, order] = joined
    return result[:, :totals], result[:, totals:]


def seat(customers: np.ndarray, new_weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each word's customers take, seated one after the other.

    The first opens a table; each later one does with weight ``new_weight``
    against the seated ones less the discount of each table. From the twentieth
    on, groups of a twentieth of those seated share one chance, so the steps
    grow with the logarithm of the customers.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    open_ = (customers > 1).nonzero()[0]
    seated = 1
    while len(open_):
        group = np.minimum(max(1, seated // 20), customers[open_] - seated)
        weight = new_weight[open_]
        odds = weight / (weight + seated - discount * tables[open_])
        tables[open_] += rng.binomial(group, odds) if seated >= 40 else rng.random(len(open_)) < odds
        seated += max(1, seated // 20)
        open_ = open_[customers[open_] > seated]
    return tables


@dataclass
class Totals:
    """What all restaurants share: sums over the corpus, and for the frequent words."""

    tokens: int
    vocabulary: int
    root_customers: np.ndarray  # by sample
    root_tables: np.ndarray  # by sample
    frequent: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray  # of each frequent word
    frequent_customers: np.ndarray  # of each frequent word in the root, by sample
    discount: float = 0.8
    root_discount: float = 0.8
    strength: float = 1.0


class Slice:
    """One slice's tokens, and the pairs of word and context among them."""

    def __init__(self, number: int, table: pa.Table, frequent: np.ndarray):
        self.number, parts = number, table.to_pylist()
        self.names, code = _numbered([_unpacked(p["names"], np.uint64) for p in parts], [p["code"] for p in parts], 1)
        self.contexts, context = _numbered([_unpacked(p["contexts"], np.uint64) for p in parts],
                                           [p["context"] for p in parts], 2)
        self.batches = [(p["batch"], _unpacked(p["sizes"], np.int64)) for p in parts]
        size = len(self.contexts)
        pair, self.token = np.unique(code * size + context // 2, return_inverse=True)
        self.word, self.context = pair // size, pair % size
        self.count = np.bincount(self.token[context % 2 > 0], minlength=len(pair))
        self.seen = np.bincount(self.word, self.count, len(self.names)).astype(np.int64)
        at = np.searchsorted(frequent, self.names)
        self.frequent = np.where(np.isin(self.names, frequent), at, -1)

    def by_context(self, *values: np.ndarray) -> np.ndarray:
        """Sums over each context's pairs."""
        return np.array([np.bincount(self.context, v, len(self.contexts)) for v in values])

    def seatings(self, start: Totals, first_tables: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Samples of the tables of each pair, and each word's customers and tables in the root.

        ``first_tables`` are those of each context in the whole corpus, with one for each pair.
        """
        rng = np.random.default_rng([17, self.number])
        tables, common = np.minimum(self.count, 1), self.frequent >= 0
        for sweep in range(SWEEPS + SAMPLES):
            customers = np.bincount(self.word, tables, len(self.names)).astype(np.int64)
            customers[common] = start.frequent_customers[0][self.frequent[common]]
            root = seat_root(customers, start, 0, rng)
            if sweep >= SWEEPS:
                yield tables, customers, root
            prior = root_probability(customers, root, start, 0)[self.word]
            tables = seat(self.count, (start.strength + start.discount * first_tables[self.context]) * prior,
                          start.discount, rng)


def seat_root(customers: np.ndarray, totals: Totals, sample: int, rng: np.random.Generator) -> np.ndarray:
    weight = (totals.strength + totals.root_discount * totals.root_tables[sample]) / (totals.vocabulary + 1)
    return seat(customers, np.full(len(customers), weight), totals.root_discount, rng)


def root_probability(customers: np.ndarray, tables: np.ndarray, totals: Totals, sample: int) -> np.ndarray:
    """Each word's probability in the shared parent restaurant."""
    rest = (totals.strength + totals.root_discount * totals.root_tables[sample]) / (totals.vocabulary + 1)
    return (customers - totals.root_discount * tables + rest) / (totals.strength + totals.root_customers[sample])


def _discount(once: np.ndarray) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return float(np.clip(once[1] / (once[1] + 2 * once[2]), 0.1, 0.95)) if once[1] and once[2] else 0.8


def _first_counts(s: Slice, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slice's part of the totals, and each context's customers and tables, with one table for each pair."""
    own, types = s.frequent < 0, np.bincount(s.word, s.count > 0, len(s.names)).astype(np.int64)
    common = s.frequent[~own]
    totals = np.concatenate([
        [s.count.sum(), (s.count > 0).sum(), (s.seen[own] > 0).sum()],
        np.bincount(np.minimum(s.count, 3), minlength=4), np.bincount(np.minimum(types[own], 3), minlength=4),
        np.bincount(common, s.seen[~own], len(frequent)), np.bincount(common, types[~own], len(frequent))])
    return np.array([totals, np.zeros(len(totals))]), s.by_context(s.count, s.count > 0)


def _first_totals(sums: np.ndarray, frequent: np.ndarray) -> Totals:
    """The totals that sampling starts from."""
    tokens, tables, vocabulary = sums[:3].tolist()
    counts, types = sums[11:].reshape(2, -1)
    vocabulary += int((counts > 0).sum())
    return Totals(tokens, vocabulary, np.array([float(tables)]), np.array([float(vocabulary)]), frequent, counts,
                  types[None], _discount(sums[3:7]), _discount(sums[7:11]))


def _sampled_counts(s: Slice, start: Totals, first_tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slice's part of the totals, and each context's tables, by sample."""
    own, totals, by_context = s.frequent < 0, [], []
    for tables, customers, root in s.seatings(start, first_tables):
        taken = np.bincount(s.word, tables, len(s.names))
        totals.append([customers[own].sum(), root[own].sum(),
                       *np.bincount(s.frequent[~own], taken[~own], len(start.frequent))])
        by_context.append(tables)
    return np.array(totals), s.by_context(*by_context)


def _sampled_totals(sums: np.ndarray, start: Totals) -> Totals:
    """The totals of the sampled seatings."""
    common = sums[:, 2:]
    # The frequent words' own tables in the root are drawn here: they are few.
    seated = [seat_root(c, start, 0, np.random.default_rng([19, i])).sum() for i, c in enumerate(common)]
    return replace(start, root_customers=sums[:, 0] + common.sum(axis=1), root_tables=sums[:, 1] + seated,
                   frequent_customers=common)


def _score(s: Slice, start: Totals, totals: Totals, contexts: np.ndarray, sampled: np.ndarray) -> Iterator[tuple]:
    """For each batch, the sums of its documents' tokens in the slice."""
    customers_of, first_tables = contexts
    common = s.frequent >= 0
    seen = s.seen.copy()
    seen[common] = totals.counts[s.frequent[common]]
    chance = np.zeros(len(s.word))
    for i, (tables, customers, root) in enumerate(s.seatings(start, first_tables)):
        customers, root = customers.copy(), root.copy()
        own = totals.frequent_customers[i]
        customers[common] = own[s.frequent[common]]
        root[common] = seat_root(own, start, 0, np.random.default_rng([19, i]))[s.frequent[common]]
        prior = root_probability(customers, root, totals, i)[s.word]
        rest = totals.strength + totals.discount * sampled[i][s.context]
        chance += (s.count - totals.discount * tables + rest * prior) / (
            totals.strength + customers_of[s.context]) / SAMPLES
    measures = ((np.log10(chance), np.float32), (np.log10(seen + 1)[s.word], np.float32), ((seen == 0)[s.word], np.uint32))
    end = 0
    for batch, sizes in s.batches:
        here, end = slice(end, end + sizes.sum()), end + sizes.sum()
        doc = np.repeat(np.arange(len(sizes)), sizes)
        yield (batch, totals.tokens, totals.vocabulary,
               *[_packed(np.bincount(doc, m[s.token[here]], len(sizes)).astype(t)) for m, t in measures], *[None] * 4)


def _add_up_documents(table: pa.Table) -> pa.Table:
    """The rows of one batch's documents."""
    score, base, unknown = 0, 0, 0
    for row in table.to_pylist():
        if row["ids"] is not None:
            ids, sizes = _unpacked(row["ids"], np.int64), _unpacked(row["sizes"], np.int64)
            nulls, learn = _unpacked(row["nulls"], bool), _unpacked(row["learn"], bool)
        else:
            tokens, vocabulary = row["tokens"], row["vocabulary"]
            score = score + _unpacked(row["score"], np.float32).astype(float)
            base = base + _unpacked(row["base"], np.float32).astype(float)
            unknown = unknown + _unpacked(row["unknown"], np.uint32).astype(np.int64)
    return pa.table({
        "doc_id": pa.array(ids, mask=nulls), "held_out": pa.array(~learn), "n_tokens": sizes, "n_known": sizes - unknown,
        "train_tokens": np.full(len(ids), tokens), "base_score": base - sizes * np.log10(tokens + vocabulary + 1),
        "score": score})


def _frequent_words(rows: DataFrame, count: int, slices: int) -> np.ndarray:
    """Words that would fill a good part of a slice, found in a sample; this only decides where tokens go."""
    least = 1 / (4 * slices)

    def often(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(words_of(text.as_py().lower()))
                seen[b"\n"] += 1
        total = seen.total()
        some = {w: n for w, n in seen.items() if n >= least * total / 4}
        yield pa.RecordBatch.from_pydict({"word": _hash_words(list(some)).view(np.int64),
                                          "n": pa.array(some.values(), pa.int64()),
                                          "total": np.full(len(some), total)})

    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, count // SAMPLE_DOCS))) == 0)
    found = (sample.select(as_bytes("text").alias("text")).mapInArrow(often, "word long, n long, total long")
             .groupBy("word").agg((F.sum("n") / F.sum("total")).alias("share")).where(F.col("share") >= least)
             .toPandas())
    return np.sort(found["word"].to_numpy(np.int64).view(np.uint64))


def score_texts(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """Log10 probabilities of every text under a model learnt from the rows marked ``learn``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, one row per row of ``docs``. Tokens are the words, ASCII letters
    lower-cased, and one end; a null text is empty. ``n_known`` counts tokens
    seen in training, ``base_score`` is the add-one unigram score. Perplexity is
    ``10 ** (-score / n_tokens)``. A null mark counts as not to be learnt from.
    Without training rows all words are unknown. An empty table gives no rows.
    Every action on the result computes it anew.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"), "text")
    count, size = rows.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    slices = max(1, -(-(size or 0) // BYTES_PER_SLICE))
    frequent = _frequent_words(rows, count, slices)
    dealt = rows.mapInArrow(_deal(slices, frequent), PACKED).repartition("slice")  # every pass reads this one shuffle
    firsts, samples = 11 + 2 * len(frequent), 2 + len(frequent)

    def count(key: tuple, own: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return _table(ASKED, [])
        s = Slice(key[0].as_py(), own, frequent)
        totals, by_context = _first_counts(s, frequent)
        return _ask(s.number, slices, totals, s.contexts, by_context)

    def sample(key: tuple, own: pa.Table, sums: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return _table(ASKED, [])
        s = Slice(key[0].as_py(), own, frequent)
        totals, contexts = _told(sums, 0, slices, firsts, s.contexts)
        totals, by_context = _sampled_counts(s, _first_totals(totals[0], frequent), contexts[1])
        return _ask(s.number, slices, totals, s.contexts, by_context)

    def score(key: tuple, own: pa.Table, sums: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:  # the documents' ids
            return _table(SUMS, [(p["batch"], *[None] * 5, p["names"], p["code"], p["context"], p["sizes"])
                                 for p in own.to_pylist()])
        s = Slice(key[0].as_py(), own, frequent)
        totals, contexts = _told(sums, 0, slices, firsts, s.contexts)
        start = _first_totals(totals[0], frequent)
        totals, sampled = _told(sums, 1, slices, samples, s.contexts)
        return _table(SUMS, _score(s, start, _sampled_totals(totals, start), contexts, sampled))

    by_slice = dealt.groupBy("slice")
    first = _add_up(by_slice.applyInArrow(count, ASKED), 0)
    sampled = _add_up(by_slice.cogroup(first.groupBy("slice")).applyInArrow(sample, ASKED), 1)
    return (by_slice.cogroup(first.unionAll(sampled).groupBy("slice")).applyInArrow(score, SUMS)
            .groupBy("batch").applyInArrow(_add_up_documents,
                                           "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                           "train_tokens long, base_score double, score double"))
