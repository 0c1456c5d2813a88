"""The corpus operators applied to whole tables: functions of a session and a folder of sources.

Each function reads its table in full, applies one operator with its production
settings and returns one digest row for each document, or the operator's own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm import chat, decontamination, divergence, language_id, language_model, licenses, mixing, \
    near_duplicates, phrases, quality, sharding, shingle_join
from staykit.llm.common import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id in decimal digits."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def speaker_renderings(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue, rendered once for each participant as the assistant."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and the similarity."""
    return decontamination.benchmark_leaks(read_table(spark, folder, "documents"),
                                           read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from each document, with its source's target."""
    mix = mixing.source_mix(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents; one in seven is held out of training."""
    return language_model.score_texts(read_table(spark, folder, "documents").withColumn("learn", _fold(7) != 2))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of each document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", quality.quality_of(docs).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words", "q.base_failed",
        "q.kept", "q.char_js", "q.word_js")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot in a uniform shuffle into 40 shards of equal row counts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; one fold in three is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    learnt = language_id.learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(docs, learnt).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's vocabulary differs from the other sources' of its language, and by which terms."""
    return divergence.source_divergence(read_table(spark, folder, "documents"), min_docs=10, top_terms=10)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(read_table(spark, folder, "documents"), min_count=100, most_words=5, top=2000)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by nine tenths or more of their three-word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"), shingle_words=3, percent=90)
