"""Quality rules: does a text's make-up resemble natural prose in some language?

Two histograms describe a text: its character classes, and how often it uses
each common word of the languages (with one bin for all other words). Languages
without a list of common words here get one from the documents that name them.
A language's reference is the sum of these histograms over all of its
documents. A text is judged by the Jensen-Shannon distance to the nearest
reference. A short text's histogram is noisy, so the distance allowed grows
with the inverse square root of its length, and texts below a minimum length
are not judged by distance at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staykit.llm.common import as_bytes, words_of

# Very common words of each language, lower-cased.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on are as with be by this from or an not at have he",
    "fr": "le la les de des du et en un une est que qui dans pour pas sur au avec ce il ne se par plus",
    "de": "der die das und in den von zu mit ist im für auf des dem nicht ein eine sich es als auch an er",
    "es": "el la los las de que y en un una por con no se del para es su al lo como más o pero sus",
}
WORD_BINS = {w.encode(): i for i, w in enumerate(dict.fromkeys(" ".join(COMMON_WORDS.values()).split()))}
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not begin a character

# Character classes: lower case, upper case, digit, space, sentence marks, symbols, other ASCII, beyond ASCII.
CLASS_OF = bytearray(b"\6" * 128 + b"\7" * 128)
for _i, _chars in enumerate((bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t\n\r\v\f",
                             b".,;:!?'\"()-", SYMBOLS)):
    for _c in _chars:
        CLASS_OF[_c] = _i
CHAR_BINS = 8
TEXTS_AT_ONCE = 256  # texts whose histograms are held together
LIST_WORDS, LEAST_SHARE = 25, 0.002  # common words of a language, and the least share of its words that each makes up


def plain_words(words: list[bytes]) -> list[bytes]:
    """Words with ASCII letters lower-cased and without sentence marks."""
    return b" ".join(words).lower().translate(None, b".,;:!?").split(b" ")


def word_bins(docs: DataFrame) -> dict[bytes, int]:
    """The bin of each common word: the lists above, and one counted for every other language that documents name."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                seen.setdefault(lang, Counter()).update(plain_words(words_of(text.as_py())))
            for lang, words in seen.items():
                words.pop(b"", None)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * (len(words) + 1), pa.string()),
                                                  "word": pa.array([None, *words], pa.binary()),
                                                  "n": pa.array([words.total(), *words.values()], pa.int64())})

    counts = (docs.where(F.col("lang").isNotNull() & ~F.col("lang").isin(*COMMON_WORDS))
              .select("lang", as_bytes("text").alias("text")).mapInArrow(count, "lang string, word binary, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = counts.where("word is null").select("lang", F.col("n").alias("total"))
    common = (counts.where("word is not null").join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
              .groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), "word"))), 1, LIST_WORDS)
                                   .getField("word").alias("words")).orderBy("lang").collect())
    bins = dict(WORD_BINS)
    for row in common:
        for word in row["words"]:
            bins.setdefault(bytes(word), len(bins))
    return bins


def histograms(text: bytes, words: list[bytes], common: dict[bytes, int]) -> np.ndarray:
    """Character-class counts followed by common-word counts of one text."""
    out = np.zeros(CHAR_BINS + len(common) + 1, np.int64)
    classes = text.translate(CLASS_OF)
    out[:CHAR_BINS] = [classes.count(c) for c in range(CHAR_BINS)]
    bins = Counter(map(common.get, plain_words(words)))
    out[-1] = bins.pop(None, 0)
    for at, n in bins.items():
        out[CHAR_BINS + at] = n
    return out


def is_prose(made: np.ndarray) -> bool:
    """Whether a histogram may serve in a reference: sentences with common words and few symbols."""
    letters, capitals, symbols = made[0] + made[1] + made[7], made[1], made[5]
    return (made[CHAR_BINS:-1].sum() >= 0.1 * made[CHAR_BINS:].sum() and capitals <= 0.2 * letters
            and symbols <= 0.01 * made[:CHAR_BINS].sum())


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each histogram in ``p`` (rows) to each in ``q`` (columns)."""
    at_once = max(1, 1_000_000 // max(1, q.size))  # so that many languages don't fill the memory
    if len(p) > at_once:
        return np.concatenate([js_distance(p[i:i + at_once], q) for i in range(0, len(p), at_once)])
    p = (p / np.maximum(p.sum(axis=1, keepdims=True), 1))[:, None, :]
    q = (q / np.maximum(q.sum(axis=1, keepdims=True), 1))[None, :, :]
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def language_references(docs: DataFrame, common: dict[bytes, int]) -> dict[str, np.ndarray]:
    """The summed histogram of each language's prose, over all documents that name a language."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                made = histograms(text, words_of(text), common)
                if is_prose(made):
                    sums[lang] = sums.get(lang, 0) + made
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(total),
                                              "bin": np.arange(len(total), dtype=np.int32), "n": total})

    rows = (docs.where("lang is not null").select("lang", as_bytes("text").alias("text"))
            .mapInArrow(add_up, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
            .toPandas())
    return {lang: part.sort_values("bin")["n"].to_numpy() for lang, part in rows.groupby("lang")}


def text_statistics(text: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines and words in repeated three-word windows."""
    word_chars = len(b"".join(words).translate(None, CONTINUATION))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated_words = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        twice = np.zeros(len(words), bool)
        at = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
        for shift in range(3):
            twice[shift:shift + len(at)] |= at
        repeated_words = int(twice.sum())
    return word_chars, symbols, len(lines) - len(set(lines)), repeated_words


def quality_of(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, char_distance: float = 0.14,
               word_distance: float = 0.25, char_noise: float = 0.5, word_noise: float = 1.5) -> Column:
    """A struct column with the statistics and the verdict on ``docs``'s texts.

    Fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    char_js, word_js, base_failed, kept``. ``base_failed``: fewer than
    ``min_words`` words, or a share above ``max_repeated`` of them in repeated
    three-word windows. Other texts are kept if both distances to one language's
    reference are within their limits: ``char_distance + char_noise /
    sqrt(words)`` and ``word_distance + word_noise / sqrt(words)``. Null and blank
    texts have no words, no distances, and fail. Only the base rules decide on a text whose language
    has no reference, and on all texts if there is none.
    """
    common = word_bins(docs)
    references = language_references(docs, common)
    table = np.array([references[k] for k in sorted(references)]).reshape(-1, CHAR_BINS + len(common) + 1)

    @F.pandas_udf(VERDICT)
    def judged(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        return pd.concat([judge(texts[i:i + TEXTS_AT_ONCE], langs[i:i + TEXTS_AT_ONCE])
                          for i in range(0, max(1, len(texts)), TEXTS_AT_ONCE)], ignore_index=True)

    def judge(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        made = np.zeros((len(texts), CHAR_BINS + len(common) + 1), np.int64)
        counts = []
        for at, text in enumerate(texts):  # the words of one text at a time, never of all
            words = words_of(text)
            counts.append((len(words), *text_statistics(text, words)))
            made[at] = histograms(text, words, common)
        out = pd.DataFrame(counts, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
        out["char_js"], out["word_js"] = None, None
        out["base_failed"] = (out.n_words < min_words) | (out.n_repeat_words > max_repeated * out.n_words)
        out["kept"] = ~out.base_failed
        if len(table) and len(out):
            by_chars = js_distance(made[:, :CHAR_BINS], table[:, :CHAR_BINS])
            by_terms = js_distance(made[:, CHAR_BINS:], table[:, CHAR_BINS:])
            root = np.sqrt(np.maximum(out.n_words.to_numpy(), 1))[:, None]
            excess = np.maximum(by_chars - char_distance - char_noise / root,
                                by_terms - word_distance - word_noise / root)
            best = (np.arange(len(out)), excess.argmin(axis=1))
            some = out.n_words.to_numpy() > 0
            out["char_js"] = np.where(some, by_chars[best], np.nan)
            out["word_js"] = np.where(some, by_terms[best], np.nan)
            out["kept"] &= (excess[best] <= 0) | (langs.notna() & ~langs.isin(list(references))).to_numpy()
        return out

    return judged(as_bytes("text"), F.col("lang"))


VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "char_js double, word_js double, base_failed boolean, kept boolean")
