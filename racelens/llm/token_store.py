"""Binary store of token ids that gives quick access to single documents.

Each document is one zstandard frame, packed with a dictionary shared by all, which is what makes short documents small.
A store is a Parquet table of blocks in ascending order of documents.  A block holds the frames of some documents one after
another, the index of their ids and offsets, and the SHA-256 of the dictionary, which lies beside the blocks.
Spark writes and reads the files, so a store can lie wherever Spark's tables can, and a task that runs twice leaves nothing
behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelens.llm.bpe import word_encoder
from racelens.llm.common import read
from racelens.llm.word_tokens import WordEncoder, default_tokenizer, tokenizer_json
from racelens.session import job_dir

END_ID = 2
DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 4000
# A block ends after this many documents or bytes.
BLOCK_DOCS, BLOCK_BYTES = 200, 1 << 20
_BLOCK = pa.schema([("shard", pa.int32()), ("first_token", pa.int64()), ("least_id", pa.int64()), ("most_id", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                    ("dictionary", pa.binary()), ("frames", pa.binary())])
BLOCK_SCHEMA = ("shard int, first_token bigint, least_id bigint, most_id bigint, doc_ids array<bigint>, n_tokens array<bigint>, "
                "offsets array<bigint>, dictionary binary, frames binary")


def _train_dictionary(docs: DataFrame, encoder: WordEncoder) -> bytes:
    """Dictionary from about ``SAMPLE_DOCS`` pieces of text, each from another document and from anywhere in it."""
    every = max(1, docs.count() // SAMPLE_DOCS)
    drawn = F.xxhash64("doc_id", F.lit("sample"))
    start = 1 + F.pmod(drawn, F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS))
    pieces = docs.where(F.pmod(drawn, F.lit(every)) == 0).select(
        F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).cast("binary")).toArrow().column(0)
    ids = list(encoder(pieces.combine_chunks()))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        # Too few or too short to train on: their plain content serves as the dictionary.
        return b"".join(ids)[:DICTIONARY_BYTES]


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)``, append ``end_id`` to each document, and write a store into a new folder.

    Documents stand in ascending order of doc_id, null first, ties by text.  A null text has only the end id.  An empty
    table gives an empty store.  A very long text is a block of its own.
    """
    spec = tokenizer_json(tokenizer or default_tokenizer())
    dictionary = _train_dictionary(docs, word_encoder(spec))
    docs.sparkSession.createDataFrame([(dictionary,)], "dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    digest, end = hashlib.sha256(dictionary).digest(), end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first_token = word_encoder(spec), TaskContext.get().partitionId(), 0
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress

        def block(ids: list[int | None], counts: list[int], frames: list[bytes]) -> pa.RecordBatch:
            known = [doc_id for doc_id in ids if doc_id is not None]
            row = {"shard": shard, "first_token": first_token, "least_id": min(known, default=None), "most_id": max(known, default=None),
                   "doc_ids": ids, "n_tokens": counts, "offsets": [0, *accumulate(map(len, frames))], "dictionary": digest,
                   "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        for batch in batches:
            ids, counts, frames, size = [], [], [], 0
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), encoder(batch.column("text"))):
                frames.append(compress(packed + end))
                ids.append(doc_id)
                counts.append(len(packed) // 4 + 1)
                size += len(frames[-1])
                if len(ids) == BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield block(ids, counts, frames)
                    first_token += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
            if ids:
                yield block(ids, counts, frames)
                first_token += sum(counts)

    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    # The frames are packed already.
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")


def _unpacked(spark: SparkSession, folder: str, blocks: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of the documents in ``blocks``, which have the column ``start``."""
    dictionary = spark.read.schema("dictionary binary").parquet(f"{folder}/dictionary").first()["dictionary"]
    digest = hashlib.sha256(dictionary).digest()

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary))).decompress
        for batch in batches:
            for place in range(batch.num_rows):
                start, doc_ids, counts, offsets, written_with, frames = (batch.column(name)[place] for name in (
                    "start", "doc_ids", "n_tokens", "offsets", "dictionary", "frames"))
                if written_with.as_py() != digest:
                    raise ValueError(f"{folder} was written with another dictionary")
                data, cuts = memoryview(frames.as_buffer()), offsets.as_py()
                starts = start.as_py() + np.cumsum([0, *counts.as_py()])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts, pa.int64()), counts.values,
                     pa.array([unpack(data[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    needed = blocks.select("start", "doc_ids", "n_tokens", "offsets", "dictionary", "frames")
    return needed.mapInArrow(load, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_token_ids(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents of a store; ``start`` counts the ids of all documents before.

    With ``doc_id``, only blocks that can hold it are read, by the ranges that the files keep of each block.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # One row per writing task: its ids follow those of the tasks before.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    if doc_id is not None:
        blocks = blocks.where((F.col("least_id") <= doc_id) & (F.col("most_id") >= doc_id))
    placed = blocks.join(starts, "shard").withColumn("start", F.col("before") + F.col("first_token"))
    found = _unpacked(spark, folder, placed)
    return found if doc_id is None else found.where(F.col("doc_id") == doc_id)


def run_token_store(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a token store and read it back: place, length and checksum of each document's ids."""
    folder = job_dir(spark, "token-store")
    write_token_ids(read(spark, data_dir, "documents"), folder, tokenizer)
    return read_token_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
