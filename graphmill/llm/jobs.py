"""One job per operator: each reads its tables from a folder of Parquet tables and returns its whole result."""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.llm import (
    bpe, decontamination, exact_search, filter_audit, language, near_duplicates, pseudonyms, quality, ranked_search,
    repeated_passages, shuffle_shards, toxicity, warc,
)
from graphmill.session import output_dir, read_table


def _in_fold(folds: int, fold: int) -> Column:
    """Whether the checksum of a document's number falls into one of `folds` equal parts."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for toxicity, with a model that never saw a quarter of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    held_out = _in_fold(4, 2)
    model = toxicity.learn_toxicity(docs, labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.col("offending.sentence").alias("offending"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for quality, with a model that never saw a third of the labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    held_out = _in_fold(3, 1)
    vectors = quality.learn_word_vectors(docs)
    network = quality.learn_quality(docs, labels.filter(~held_out), vectors)
    scored = quality.score_quality(docs, vectors, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identify the language of every document, with a model that never saw a fifth of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold(5, 0)
    model = language.learn_languages(docs.filter(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document, and return the digests of its token ids and of the decoded text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    vocabulary = bpe.read_vocabulary()
    decoded = bpe.decode_ids(bpe.encode_texts(docs, vocabulary).drop("text"), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding among all others."""
    vectors = exact_search.whole_number_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", 256)
    found = exact_search.top_k(vectors, F.col("id") % 50 == 0, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def private_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data and secrets, and what was replaced where."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key of the pseudonyms: setting spark.graphmill.pseudonymKey. Whoever knows it can undo them.

    Without the setting, each run draws a key of its own and forgets it.
    """
    return (spark.conf.get("spark.graphmill.pseudonymKey", None) or secrets.token_hex()).encode()


def training_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to forty shards in random order, with counts at most one apart, and tell what each holds where."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    placed = shuffle_shards.shuffle_into_shards(docs, "doc_id", 40)
    shards = shuffle_shards.write_shards(placed, output_dir(spark, "training-shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, read_table(spark, base_dir, "benchmark"))


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere too."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(docs)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of every document: five-word shingles, similarity of 0.75 or more."""
    return near_duplicates.find_classes(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each language's documents, at every step of every order."""
    return filter_audit.audit_filters(spark, os.path.join(base_dir, "documents.parquet"), read_table(spark, base_dir, "labels"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives, equal ones once, and return what their records say when read back."""
    pages = read_table(spark, base_dir, "pages").select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload"))
    folder = output_dir(spark, "warc")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = warc.write_archives(warc.mark_revisits(pages), folder, now)
    return warc.read_records(index, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return ranked_search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), 10)
