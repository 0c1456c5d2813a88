"""Language identification with one Bloom filter for all languages.

Each slot of the filter is a bit mask with one bit per language, so one look-up
returns every language that has an n-gram: the masks of the n-gram's slots are
and-ed. A text's hits are counted per language and corrected for the share of
hits that the filter gives by accident; the language with the highest corrected
share wins.

N-grams are runs of four UTF-8 bytes of the lower-cased text, everything but
letters being a space. A language has those that make up a certain share of
its training texts and that are not much rarer there than elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.llm.common import as_bytes

SLOTS_BITS = 21
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint64)  # odd, one per look-up
SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
BYTES_AT_ONCE = 1 << 22
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    """The four-byte n-grams of a text, as numbers."""
    data = np.frombuffer(b"  " + text.lower().encode("utf-8", "replace").translate(SPACED) + b"  ", np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, 4).copy().view("<u4").ravel()


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all of ``docs``; rows with a null text or language count nothing."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch]).to_pandas()
            for lang, texts in table.groupby("lang")["text"]:
                joined, size = [], 0
                for text in [*texts, None]:
                    if text is None or size > BYTES_AT_ONCE:
                        held[lang] = _merged(held.get(lang), grams("  ".join(joined)))
                        joined, size = [], 0
                    if text is not None:
                        joined.append(text)
                        size += len(text)
        for lang, (codes, n) in held.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()),
                                              "gram": codes.astype(np.int64), "n": n})

    return (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _merged(old: tuple | None, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, n = np.unique(codes, return_counts=True)
    if old is None:
        return found, n
    both, place = np.unique(np.concatenate([old[0], found]), return_inverse=True)
    return both, np.bincount(place, np.concatenate([old[1], n])).astype(np.int64)


@dataclass
class LanguageFilter:
    """The filled filter: masks by plane (64 languages each) and slot."""

    languages: list[str]
    masks: np.ndarray

    def __post_init__(self) -> None:
        filled = np.array([np.count_nonzero(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1))
                           for i in range(len(self.languages))])
        self.accident = (filled / self.masks.shape[1]) ** len(MULTIPLIERS)

    def shares(self, text: str) -> np.ndarray:
        """For each language, the corrected share of the text's n-grams that it has."""
        codes, n = np.unique(grams(text), return_counts=True)
        hits = np.zeros(len(self.languages))
        for plane in range(len(self.masks)):
            found = np.bitwise_and.reduce(self.masks[plane][slots(codes)], axis=0)
            for i in range(plane * 64, min(len(hits), plane * 64 + 64)):
                hits[i] = n[(found >> np.uint64(i % 64) & np.uint64(1)).astype(bool)].sum()
        return np.clip((hits / n.sum() - self.accident) / np.maximum(1 - self.accident, 1e-9), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its part of all shares; ``und`` without text, letters or languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0


def slots(codes: np.ndarray) -> np.ndarray:
    """The slots of each n-gram, one row per look-up."""
    mixed = codes.astype(np.uint64)[None, :] * MULTIPLIERS[:, None]
    return ((mixed ^ (mixed >> np.uint64(29))) * MULTIPLIERS[0] >> np.uint64(64 - SLOTS_BITS)).astype(np.int64)


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of each language's n-grams, counted from 1 as Spark's bitmaps do."""
    for batch in batches:
        for places in slots(batch.column("gram").to_numpy()) + 1:
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(places)], ["lang", "place"])


def learn_languages(docs: DataFrame, least_share: float = 1e-6, least_ratio: float = 0.3) -> LanguageFilter:
    """A filter learnt from all of ``docs`` (``lang``, ``text``).

    An n-gram belongs to a language if it makes up at least ``least_share`` of
    the language's n-grams, which bounds the filter's load, and at least
    ``least_ratio`` of the share it has in the language where it is commonest.
    Only the filter's slots reach the driver: 256 KB a language at most.
    """
    counts = gram_counts(docs)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select(
        "lang", "gram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= least_share)
    most = F.max("share").over(Window.partitionBy("gram"))
    own = shares.withColumn("most", most).where(F.col("share") >= least_ratio * F.col("most"))
    filled = own.select("lang", "gram").mapInArrow(_places, "lang string, place long").groupBy(
        "lang", F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    languages = sorted({row["lang"] for row in filled})
    number = {lang: i for i, lang in enumerate(languages)}
    masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOTS_BITS), np.uint64)
    for row in filled:
        i = number[row["lang"]]
        flags = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(np.uint64)
        start = (row["part"] - 1) * len(flags)
        masks[i // 64][start:start + len(flags)] |= flags << np.uint64(i % 64)
    return LanguageFilter(languages, masks)


def language_of(docs: DataFrame, learnt: LanguageFilter) -> Column:
    """A struct column ``lang, score`` for ``docs``'s texts; whole texts are read."""
    shared = docs.sparkSession.sparkContext.broadcast(learnt)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(F.col("text"))
