"""Token counts of documents with a persistent cache of counts by content.

The cache is a Parquet folder of (content_digest, tokenizer_digest, n_tokens).
A run looks every text up by its digest and that of the tokenizer file, encodes
each distinct text that is missing once, appends its count, and joins the
counts back.  A new tokenizer version has another digest and so starts anew.

A null text counts as empty and has 0 tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlens.llm.chunk_memo import text_lists
from crmlens.llm.tokenizer_files import load

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens bigint"


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def normalised(text: Column, fold_white_space: bool) -> Column:
    """What the digest of a text covers: null as empty, and runs of white space as one space
    if the tokenizer drops white space anyway."""
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, "[ \\t\\r\\n]+", " ")) if fold_white_space else text


def read_cache(docs: DataFrame, folder: str) -> DataFrame:
    """The counts stored so far; none if the folder does not exist yet."""
    spark = docs.sparkSession
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _count_rows(tokenizer_file: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(tokenizer_file)
        for batch in batches:
            for at, texts in text_lists(batch.column(1)):
                counts = pa.array([len(ids) for ids in tokenizer.encode(texts)], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), counts], ["content_digest", "n_tokens"])

    return rows


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache_folder: str, fold_white_space: bool = False
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8) and n_tokens.

    ``tokenizer_file`` must be readable on the executors, ``cache_folder`` must
    be shared by them.  Two runs that add the same text at the same time leave
    two equal rows in the cache, which is read without repeats.  Set
    ``fold_white_space`` only for tokenizers that drop white space.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    content = normalised(F.col("text"), fold_white_space).alias("text")
    keyed = docs.select(F.col("doc_id").cast("bigint"), size, content)
    keyed = keyed.withColumn("content_digest", F.unhex(F.sha2("text", 256)))
    version = file_digest(tokenizer_file)
    of_version = F.col("tokenizer_digest") == version
    known = read_cache(docs, cache_folder).where(of_version).select("content_digest")
    missing = (
        keyed.join(known, "content_digest", "left_anti").groupBy("content_digest").agg(F.first("text").alias("text"))
    )
    counted = missing.mapInArrow(_count_rows(tokenizer_file), "content_digest binary, n_tokens bigint")
    counted.select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache_folder)
    counts = read_cache(docs, cache_folder).where(of_version).groupBy("content_digest").agg(F.first("n_tokens").alias("n_tokens"))
    return keyed.select("doc_id", "n_bytes", "content_digest").join(counts, "content_digest").select("doc_id", "n_bytes", "n_tokens")
