"""From raw documents to token files for training: five steps, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.llm import decontaminate, language, mixing, simhash, token_files
from auditflow.llm.queries import tokenizer_file
from auditflow.llm.tables import bound_batches, read
from auditflow.session import run_dir

#: A document whose likeliest language has less than this chance is in none of them.
LEAST_LANGUAGE_SCORE = 0.3
#: A document of which more than this share of the words is benchmark text goes whole; others lose only the passages.
MOST_BENCHMARK_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; those without a letter, or like no language, go."""
    bound_batches(spark)
    model = language.train(docs)
    found = docs.select(F.struct("*").alias("row"), language.language_of("text", model).alias("found"))
    return found.filter((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    bound_batches(spark)
    return simhash.without_near_duplicates(docs, shingle=4, max_bits=4)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the benchmark passages cut out; those that are mostly benchmark text go."""
    bound_batches(spark)
    kept = decontaminate.without_passages(docs, read(spark, data_dir, "benchmark"), max_share=MOST_BENCHMARK_SHARE)
    if "n_chars" not in docs.columns:
        return kept
    length = F.length("text")  # less than was counted where a passage is gone
    return kept.withColumn("n_chars", F.when(length < F.col("n_chars"), length.cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in proportion to their weights; a document can come up to three times."""
    return mixing.mixed_corpus(docs, weights=(5, 2, 1), rounds=3)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, read back from the token files."""
    bound_batches(spark)
    path = run_dir(spark, "corpus_tokens")
    token_files.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0, most_words=100_000)
    return token_files.read_tokens(spark, path)


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("benchmark_passages", uncontaminated),
    ("source_mixture", mixed),
    ("token_files", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the steps to ``documents``, each written as Parquet and read again for the next."""
    docs = read(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, step in STAGES:
        step(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
