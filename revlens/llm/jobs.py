"""The corpus operators applied to a folder of tables.

The folder holds Parquet tables ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html).
Every job reads its tables whole and returns one lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    lm_scoring,
    mixing,
    ngram_join,
    piece_encoding,
    quality_classifier,
    quality_rules,
    source_divergence,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from revlens.llm.storage import saved, with_ids
from revlens.session import scratch_path

#: Share of the words that each language gets in the training mix.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
WHITE_SPACE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of each document and whether it passes the cutoffs of its language and source."""
    return quality_rules.apply_quality_rules(table(spark, base_dir, "documents"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a 4-word shingle similarity of 0.85 or more."""
    return ngram_join.similar_documents(table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document an earlier one already holds, and a digest of the words left."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    cut = substring_dedup.remove_repeated_passages(docs)
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", sha256(words).alias("kept_sha256"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    encoded = piece_encoding.encode_texts(table(spark, base_dir, "documents").select("doc_id", "text"))
    return piece_encoding.decode_ids(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256(F.col("text")).alias("decoded_sha256"))


TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels").where(~held_out).select("doc_id", "toxic")
    insults = toxicity.learn_insults(toxicity.labelled_texts(docs, labels))
    return toxicity.score_toxicity(docs, insults).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weakly supervised classifier's verdict on each document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return quality_classifier.classify_quality(docs).drop("text")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document reads like those labelled good rather than like all documents."""
    good = table(spark, base_dir, "labels").where("quality = 1").select("doc_id").distinct()
    docs = with_ids(table(spark, base_dir, "documents").select("doc_id", "text"),
                    good.withColumn("good", F.lit(True)), "left")
    return lm_scoring.cross_entropy_difference(docs, "good")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, and list the records as a reader of the archives finds them."""
    path = scratch_path(spark, "warc")
    warc.write_archives(table(spark, base_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, f"^{warc.RECORD}(-?[0-9]+)$", 1).try_cast("long")
    records = warc.read_archives(spark, path)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"), "problem")


def mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that the languages' words meet their target weights."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    described = saved(mixing.describe_texts(docs).drop("text"), "letters")
    return mixing.mix_to_targets(described, described, LANGUAGE_TARGETS).drop("letters", "lang")


def source_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the vocabularies of each language's sources lie apart, and the terms that set each one apart."""
    return source_divergence.source_divergence(table(spark, base_dir, "documents"))


#: Tokens that a training example can hold.
TOKEN_LIMIT = 512


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training example."""
    return token_counts.count_tokens(table(spark, base_dir, "documents")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
