"""From raw documents to packed training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm.packing import pack_documents
from rxflow.llm.passages import remove_passages
from rxflow.llm.queries import tokenizer_file
from rxflow.llm.repetition import kept_documents
from rxflow.llm.simhash import near_duplicates
from rxflow.llm.texts import ROW, scanned_rows
from rxflow.session import new_work_dir
from rxflow.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the repetition rules keep."""
    return kept_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Exactly one document of each group of near duplicates: that with the smallest doc_id, one without an id only if none has any."""
    rows = scanned_rows(docs, "near_duplicates")
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").drop(ROW)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one or part of the text already has."""
    return remove_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' token ids in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``; each result is written to the shared work folder."""
    docs, work = read_table(spark, base_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
