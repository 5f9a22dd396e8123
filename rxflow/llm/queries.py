"""Named queries: each applies one operator, with production parameters, to the whole table it is for.

``base_dir`` holds ``documents.parquet`` (doc_id, text and metadata) and ``labels.parquet`` (doc_id, quality).
Tokenizer files are read from the folder in the environment variable
``TOKENIZER_DIR`` where no other is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm import (
    collocations, context_tree, hilbert, packing, passages, piece_encoding, quality_classifier, repetition, simhash, token_store,
)
from rxflow.session import new_work_dir
from rxflow.sources.tables import read_table

C = F.col
SHARDS = 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, repetition and the verdict for every document."""
    return repetition.repetition_rules(read_table(spark, base_dir, "documents"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a model of the training documents predicts each document."""
    return context_tree.score_documents(read_table(spark, base_dir, "documents"))


def passage_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that repeat within or across documents, and which of them to remove."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(read_table(spark, base_dir, "documents"), model), model)
    ids = F.array_join(C("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def metadata_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document in Hilbert order of source, language and size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    path = f"{new_work_dir(spark, 'shards')}/metadata"
    read_table(spark, base_dir, "documents").select("doc_id", "source", "lang", size.alias("size"), crc.alias("text_crc32")).write.parquet(path)
    placed = hilbert.hilbert_shards(spark.read.parquet(path), "doc_id", ["source", "lang", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to bit-packed files, and report where each lies, as read back from them."""
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    token_store.write_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mined_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of quality; every third one, by its id, is held out to test the scores."""
    held_out = F.coalesce(F.crc32(C("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = quality_classifier.score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
