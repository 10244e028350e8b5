"""The corpus operators over the tables of a folder, with production parameters.

Each function takes a session and a folder holding ``documents.parquet``,
``conversations.parquet`` and ``embeddings.parquet``, and returns its
operator's result over the whole table, in short columns (counts and digests).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.llm import bpe, chat, lines, maxscore, mixing, packing, quality, simhash, substrings, surrogates, token_files
from sightscore.llm.common import stored
from sightscore.sources.tables import read_table
from sightscore.sources.workspace import shared_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
REPEATED_BYTES = 400
# The session setting that holds the secret for surrogates. Without it, each run has its own.
KEY_SETTING = "sightscore.surrogates.key"


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def surrogate_key(spark: SparkSession) -> str:
    """The configured secret, by which equal values have equal surrogates in all runs, or a new one."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def hex_fingerprint(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document has, with the removed lines' places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the written files, how many there are, and their checksum."""
    manifest = token_files.write_token_files(
        read_table(spark, folder, "documents"), shared_folder(spark, "token-files"), tokenizer_path(), END_ID
    )
    return token_files.document_checksums(manifest)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that isn't the beginning of a longer one, as one text."""
    return chat.format_conversations(read_table(spark, folder, "conversations"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, tokenizer_path()).drop("text"), tokenizer_path())
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document, when, and after how many words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    # A number for each row, since rows may share their id.
    planned = stored(mixing.planned_mix(docs).select("doc_id", "mix", F.monotonically_increasing_id().alias("line")), "mixed")
    run = mixing.training_order(planned).groupBy("line").agg(
        F.sort_array(F.collect_list("position")).alias("positions"), F.sort_array(F.collect_list("start")).alias("starts")
    )
    mix = F.col("mix")
    return planned.join(run, "line", "left").select(
        "doc_id",
        mix["size"].alias("size"),
        mix["source_size"].alias("source_size"),
        mix["target"].alias("target"),
        (mix["size"] * F.coalesce(F.size("starts"), F.lit(0))).alias("taken"),
        F.coalesce("positions", F.array().cast("array<double>")).alias("positions"),
        F.coalesce("starts", F.array().cast("array<long>")).alias("starts"),
    )


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with invented values for its personal data."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without its strings of 400 bytes that occur elsewhere, with how much was removed and a digest of the rest.

    A character that was cut in two shows as a replacement mark in ``text``; the digest is of the bytes.
    """
    docs = read_table(spark, folder, "documents")
    return substrings.remove_repeated_strings(docs, REPEATED_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return quality.measured(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return maxscore.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.pack_documents(docs, tokenizer_path(), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step_id"
    )
