"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

Documents link when their fingerprints differ in at most two bits.  A
fingerprint is cut into three segments.  Two errors leave one segment intact
and, of the two others, at most one error in the next segment unless the third
holds both or one each -- in every case some segment is equal on both sides
while the segment after it differs in at most one bit.  So each fingerprint is
filed under (equal segment, near codeword of the next segment), and looked up
under (equal segment, home codeword of the next); the pairs found are verified by
counting differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import packed, read, stored
from racelens.llm.components import connected_components
from racelens.llm.golay import near_codewords

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CROWDED = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: bit b is set if more than half of its shingles' hashes have it set.

    A-Z count as lower case; shingles are runs of ``shingle_words`` words joined
    by a space, repeats included.  A shorter text is one shingle, a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        n = len(words) - shingle_words + 1
    else:
        shingles, n = iter([b" ".join(words)]), 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts = np.zeros(2048, np.int64)
    for start in range(0, n, _BLOCK):
        block = np.fromiter(hashes, np.dtype("<u8"), min(_BLOCK, n - start))
        places = block.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(places.ravel(), minlength=2048)
    ones = counts.reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, row_hash, fp)`` per row; ``row_hash`` tells rows apart that share a doc_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_hash"), pa.array(prints, pa.int64())],
                ["doc_id", "row_hash", "fp"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.xxhash64("doc_id", "text").alias("row_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, row_hash bigint, fp bigint")


def _keys(prints: DataFrame, places: int) -> DataFrame:
    """``(key, fp)``: each fingerprint under the first ``places`` codewords of its three segment pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy().view(np.uint64)
            parts = [(fp >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
            found = []
            for i, part in enumerate(parts):
                codes = near_codewords(parts[(i + 1) % 3])[:, :places]
                fresh = np.ones(codes.shape, bool)
                fresh[:, 1:] = codes[:, 1:] != codes[:, :1]
                row, place = np.nonzero(fresh)
                found.append((i << 34 | part[row] << 12 | codes[row, place], fp[row].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["key", "fp"])

    return prints.select("fp").mapInArrow(run, "key bigint, fp bigint")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``prints(fp)`` within ``max_bits`` (0 to 2) bits.

    Under a key with up to ``crowded`` fingerprints every pair is compared.
    The fingerprints of a fuller key are linked without pairs, and just as
    completely: two of them differ in at most two bits exactly if some value is
    within one bit of both, so each is filed under itself and its 64 one-bit
    changes and linked to the smallest fingerprint there.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find fingerprints that differ in at most two bits")
    filed = _keys(prints, 6)
    full = stored(filed.groupBy("key").count().where(F.col("count") > crowded).select("key"), "simhash")
    pairs = (_keys(prints, 1).join(filed.join(full, "key", "left_anti").withColumnRenamed("fp", "other"), "key")
             .where((F.col("fp") < F.col("other"))
                    & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits))
             .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    crowd = filed.join(full, "key", "left_semi").select("fp").distinct()
    changes = [F.lit(0).cast("bigint"), *(F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(64))]
    if max_bits == 2:
        around = crowd.select("fp", F.explode(F.array(*changes)).alias("change")).select(
            "fp", F.col("fp").bitwiseXOR(F.col("change")).alias("value"))
        lowest = around.groupBy("value").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
        stars = around.join(lowest, "value").where("fp > low").select(F.col("fp").alias("a"), F.col("low").alias("b"))
    else:
        near = crowd.select("fp", F.explode(F.array(*changes[:1 if max_bits == 0 else 65])).alias("change"))
        stars = (near.select(F.col("fp").alias("a"), F.col("fp").bitwiseXOR(F.col("change")).alias("b"))
                 .join(crowd.select(F.col("fp").alias("b")), "b", "left_semi").where("a > b").select("a", "b"))
    return pairs.unionAll(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, row_hash, fingerprint, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links, the row's own included,
    and ``kept`` marks the rows of one document per component: those of the
    smallest doc_id, and among different texts under that id the one with the smallest
    ``row_hash``.  A null text counts as empty, texts without words share
    fingerprint zero, a null doc_id is used only where the component has no
    other, and an empty table gives no rows.
    """
    rows = stored(fingerprints(docs, shingle_words), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash"))
    prints = stored(rows.groupBy("fp").agg(first.alias("first")), "simhash")
    component = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fp")
    linked = stored(component.join(prints, "fp"), "simhash")
    lead = linked.groupBy("component").agg(F.min("first").alias("lead"))
    moved = linked.join(lead, "component").select("fp", "lead")
    leads = prints.join(moved, "fp", "left").select("fp", F.coalesce("lead", "first").alias("lead"))
    return rows.join(leads, "fp").select(
        "doc_id", "row_hash", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("lead.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("lead.doc_id")) & (F.col("row_hash") == F.col("lead.row_hash"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all its columns unchanged.

    Of rows with the same doc_id and text one stays.
    """
    # Among very many rows some differ under one hash, but hardly under one doc_id as well.
    kept = near_duplicates(docs, shingle_words, max_bits).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("row_hash").alias("kept_hash")).distinct()
    rows = packed(docs).select("doc", F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.doc_id", "doc.text").alias("row_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("row_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "row_hash"]).select("doc.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id", "kept")
