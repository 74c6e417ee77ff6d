"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps, with the columns of the table
`documents`; the last one returns token ids in place of the text. `run` writes every stage's result to shared storage
and hands it to the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.llm import bpe, decontamination, jobs, language, near_duplicates, pseudonyms
from graphmill.session import output_dir, read_table, written


# Texts can be long, so what is read or sent to Python at a time is bounded by less than Spark's own settings.
BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "500",
}


def _whole(docs: DataFrame) -> Column:
    """All columns as one, so that none can clash with those that an operator adds."""
    return F.struct(*docs.columns).alias("row")


def _small_batches(spark: SparkSession) -> None:
    """Read texts and send them to Python in small batches, unless the session has settings of its own."""
    for name, size in BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (null, empty or without a letter), and fill in missing language labels."""
    _small_batches(spark)
    model = language.learn_languages(docs)
    if not model.languages:  # nothing to learn from, so only the letters count
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs.select(_whole(docs)), model, "row.text").filter(F.col("lang_pred") != language.UNKNOWN)
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.select(*[lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the smallest doc_id, and one of repeated rows.

    Null and empty texts are like no other and stay.
    """
    _small_batches(spark)
    classes = near_duplicates.find_classes(docs.select("doc_id", "text"))
    others = classes.filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), _whole(docs))
    return rows.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "content"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table `benchmark`, also with other numbers, names or units.

    Null and empty texts hold none and stay.
    """
    _small_batches(spark)
    leaks = decontamination.find_leaks(docs.select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data and secrets. Null texts stay null."""
    _small_batches(spark)
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("row")
    hidden = pseudonyms.pseudonymize(docs.select(others, "text"), jobs.pseudonym_key(spark))
    length = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return hidden.select("row.*", "text", length).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    _small_batches(spark)
    vocabulary = bpe.read_vocabulary()
    decoded = bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary), vocabulary)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("private_values", hide_private_values),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` in the folder `sf_dir`."""
    folder = output_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
