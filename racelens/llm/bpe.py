"""Byte-pair encoding and decoding of texts with an index of pair occurrences.

All new pieces of a batch are laid out in one sequence of symbols.  An index maps
each pair of neighbouring symbols that can merge to all its places.  Pairs are
merged in ascending rank at all their places at once, and only the lists of
the neighbouring pairs change.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import packed, read, worker_memory
from racelens.llm.word_tokens import END, STAND_IN, WordEncoder, WordSplitter, default_tokenizer, tokenizer_json

# Texts handed back to Spark at once.
PART_ROWS = 100


class PairIndexBpe:
    """Merges of a vocabulary, applied to many pieces at once."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        first, second, self._merged = (np.array(ids, np.int64) for ids in zip(
            *((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)))
        keys = first << 32 | second
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self._first, self._second = first, second
        self._byte = np.array([vocab[STAND_IN[b]] for b in range(255)] + [-1], np.int64)
        self._last_byte = np.array([vocab[STAND_IN[b] + END] for b in range(255)] + [-1], np.int64)
        # Merges after which a pair of lower rank, or the same pair shifted by one, can turn up next to them.
        soonest = np.full(max(vocab.values()) + 1, len(pairs))
        np.minimum.at(soonest, first, np.arange(len(pairs)))
        np.minimum.at(soonest, second, np.arange(len(pairs)))
        self._in_turn = (soonest[self._merged] < np.arange(len(pairs))) | (first == second)

    def _rank_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranks of pairs of symbols, -1 where they do not merge."""
        keys = first << 32 | second
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], -1)

    def __call__(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each piece; within a piece the lowest rank goes first, then the leftmost place."""
        if not pieces:
            return []
        # Pieces stand one after another, each closed by -1 (UTF-8 has no byte 255); a merged symbol leaves -2
        # where its second part was.
        data = np.frombuffer(b"\xff".join(map(str.encode, pieces)) + b"\xff", np.uint8)
        ends = np.flatnonzero(data == 255) + 1
        symbols = self._byte[data]
        symbols[ends - 2] = self._last_byte[data[ends - 2]]
        owner = np.repeat(np.arange(len(pieces)), np.diff(ends, prepend=0))
        following, previous = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        following[-1] = -1
        places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def file(at: np.ndarray, ranks: np.ndarray) -> None:
            """Enter places under the ranks of the pairs that start there."""
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if len(at) > 1:
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    rank = int(ranks[start])
                    if rank not in places:
                        heappush(active, rank)
                    places[rank].append(at[start:end])

        file(np.arange(len(symbols) - 1), self._rank_of(symbols[:-1], symbols[1:]))
        while active:
            rank = heappop(active)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = at[(symbols[at] == self._first[rank]) & (symbols[following[at]] == self._second[rank])]
            if self._in_turn[rank] and len(at) > 1:
                at.sort()
                leftmost = np.unique(owner[at], return_index=True)[1]
                if len(leftmost) < len(at):
                    rest = np.delete(at, leftmost)
                    file(rest, np.full(len(rest), rank))
                at = at[leftmost]
            if len(at):
                after = following[at]
                right = following[after]
                symbols[at], symbols[after] = self._merged[rank], -2
                following[at], previous[right] = right, at
                starts = np.concatenate([previous[at], at])
                file(starts, self._rank_of(symbols[starts], symbols[following[starts]]))
        left = symbols >= 0
        ids = symbols[left].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(left)[ends - 1]).tolist()]
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]


def word_encoder(spec: str) -> WordEncoder:
    """Encoder of whole texts for the tokenizer ``spec`` (its file's content).

    It keeps the words that it has learnt from one task of a worker to the next.
    """
    memory = worker_memory()
    if memory.get("spec") != spec:
        splitter = WordSplitter(spec)
        memory["spec"], memory["encoder"] = spec, WordEncoder(splitter, PairIndexBpe(splitter.model))
    return memory["encoder"]


def id_decoder(spec: str) -> Callable[[bytes | None], str]:
    """Function from packed ids to their tokens joined by spaces, as a tokenizer file without a decoder has it.

    Ids outside the vocabulary are left out; null gives an empty text.
    """
    settings = json.loads(spec)
    tokens = {id_: token for token, id_ in settings["model"]["vocab"].items()}
    tokens.update((token["id"], token["content"]) for token in settings["added_tokens"])
    return lambda ids: " ".join([tokens[i] for i in np.frombuffer(ids or b"", "<u4").tolist() if i in tokens])


def encode(text: Column, spec: str) -> Column:
    """Ids of a text under the tokenizer ``spec`` (its file's content), as little-endian unsigned 32-bit integers.

    Equal to what the tokenizers library gives without special tokens around the text; a null text counts as empty.
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(spec)
        for batch in batches:
            for part in batched(encoder(batch), PART_ROWS):
                yield pa.array(part, pa.binary())

    return ids(text.cast("binary"))


def decode(ids: Column, spec: str) -> Column:
    """Text of ids packed by ``encode``, see ``id_decoder``."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = id_decoder(spec)
        for batch in batches:
            for part in batched(batch, PART_ROWS):
                yield pa.array([decoder(row.as_py()) for row in part], pa.string())

    return text(ids)


def encode_and_decode(text: Column, spec: str) -> Column:
    """Struct of a text's ``ids``, as by ``encode``, and of what ``decode`` makes of them, ``decoded``, in one pass."""
    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = word_encoder(spec), id_decoder(spec)
        for batch in batches:
            for part in batched(encoder(batch), PART_ROWS):
                decoded = pa.array(list(map(decoder, part)), pa.string())
                yield pa.StructArray.from_arrays([pa.array(part, pa.binary()), decoded], ["ids", "decoded"])

    return both(text.cast("binary"))


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with the columns ``n_tokens`` and ``ids`` (packed as by ``encode``) in place of any of that name."""
    spec = tokenizer_json(tokenizer or default_tokenizer())
    coded = packed(docs).withColumn("ids", encode(F.col("doc.text"), spec))
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in ("n_tokens", "ids")]
    return coded.select(*kept, (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


def run_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of ids, digest of the ids and of the decoded text."""
    spec = tokenizer_json(tokenizer or default_tokenizer())
    both = encode_and_decode(F.col("text"), spec).alias("both")
    coded = read(spark, data_dir, "documents").select("doc_id", both).select("doc_id", "both.*")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
