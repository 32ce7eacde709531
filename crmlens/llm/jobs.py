"""Entry points: the operators applied to the tables of a folder.

Each ``(spark, folder)`` function reads ``documents``, ``labels`` or ``pages``
(one Parquet dataset each) and returns one row per document, piece or page.
Digests stand for the long values, so that results can be compared.
Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlens.llm import (
    byte_bpe,
    chat,
    conversation_repair,
    html_text,
    jaccard,
    minhash,
    packing,
    quality,
    sharding,
    spelling,
    token_counts,
    toxicity,
)
from crmlens.session import work_dir
from crmlens.sources.tables import read_table

SEQUENCE_TOKENS, END_OF_TEXT = 4096, 1
TOKEN_LIMIT = 2048
SHARDS = 24


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of the documents goes in sequences of SEQUENCE_TOKENS tokens."""
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, END_OF_TEXT)
    sized = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(sized, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, and what reads back from the output."""
    turns = conversations.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    done = chat.format_conversations(turns)
    read = done.select(
        "conv_id",
        chat.read_turns(F.col("formatted")).alias("read"),
        F.array_join(chat.read_loss(F.col("formatted"), F.col("turns")), "").alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation (conv_id, turn, role, text), its cheapest repair, and a digest of what that leaves."""
    found = conversation_repair.repair_conversations(turns)
    lines = F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a network learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    network = toxicity.train_on(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_of(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, folder, "documents"), n=4, similarity=(85, 100))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles, and which of each group stays."""
    return minhash.near_copies(read_table(spark, folder, "documents"), n=4)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document and the verdicts of the base and the current policy."""
    ledger = quality.rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id",
        *quality.MEASUREMENTS[:5],
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("v1").alias("kept"),
        "failed",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    sharded = sharding.shard_by_bytes(rows, F.col("size"), F.xxhash64("doc_id", "text_crc32"), SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Usual form, near words and counts of every frequent word in the documents' texts."""
    return spelling.spelling_variants(spelling.count_words(docs))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_pages(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, through a cache of counts that starts empty."""
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), work_dir(spark, "token-counts"), fold_white_space=True
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
