"""Prepare a corpus of documents for training: from raw texts to token ids.

Each stage takes (spark, docs, tables) and returns the documents that it lets
pass, with the columns that they came with; the last returns token ids.  Null
texts pass as empty ones, but for the language stage, which removes them.  Rows
that repeat a doc_id pass or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proplake.llm import bpe, decontamination, language, line_runs, ngram_join
from proplake.llm.tables import kept


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told by those with a `lang`; null texts and texts without letters go."""
    found = language.predict(docs, language.learn(docs))
    return docs.join(found.where(F.col("lang_pred") == language.UNKNOWN), "doc_id", "left_anti").select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has; those left without words go."""
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cut = line_runs.without_repeated_runs(packed).where("n_removed = 0 or n_left > 0")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(length))
    return cut.select(row.alias("row")).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of each group of similar ones."""
    groups = ngram_join.similar_documents(docs)
    return docs.join(groups.where("doc_id <> component_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontamination.contained_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of each document, as little-endian 32-bit integers."""
    return bpe.encode(docs, bpe.definition_file())


STAGES = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("similar documents", one_of_each),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in `tables`, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, tables))
    return docs
