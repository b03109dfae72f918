"""Harmonic packing of tokenised documents into fixed-length sequences.

A document is cut where its rest matches a reciprocal of the sequence length
(1/1, 1/2, 1/3, ...). A sequence of class k then takes exactly k pieces, so
each task fills its sequences alone and with almost no padding. What is left of
a task's unfinished sequences is placed first-fit, largest piece first.

Defined results: a NULL or empty text is a document of its end token alone;
repeated rows are packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.sampling import read_corpus

# The vocabulary's own rule for splitting text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
TAIL = 128  # a document's last tokens, up to this many, are not cut further

_models: dict[str, tiktoken.Encoding] = {}


def tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, read once per worker process."""
    if path not in _models:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _models[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
    return _models[path]


def cut(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Lengths of a document's pieces and the class of each: pieces per sequence."""
    while tokens > TAIL:
        k = -(-capacity // tokens)  # the smallest class whose share fits
        yield capacity // k, k
        tokens -= capacity // k
    if tokens:
        yield tokens, capacity // tokens


def first_fit(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """Sequences for the pieces that filled no sequence of their class."""
    bins: list[list[tuple]] = []
    room = np.zeros(0, np.int64)
    for piece in sorted(pieces, key=lambda p: -p[2]):
        fits = np.flatnonzero(room >= piece[2])
        if not len(fits):
            bins.append([])
            room = np.append(room, capacity)
            fits = [len(bins) - 1]
        bins[fits[0]].append(piece)
        room[fits[0]] -= piece[2]
    return bins


SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])


def pack(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers. ``end_id`` is appended to every document. Sequence ids combine
    the task's partition with a counter, so a retried task gives the same ones.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokenizer(ranks_path)
        sequence = TaskContext.get().partitionId() << 33
        waiting: dict[int, list[tuple]] = {}
        done: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                done.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(SCHEMA)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(model.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                at = 0
                for length, k in cut(len(ids), capacity):
                    group = waiting.setdefault(k, [])
                    group.append((doc_id.as_py(), at, length, ids[at:at + length].tobytes(), len(ids)))
                    at += length
                    if len(group) == k:
                        close(waiting.pop(k))
                if len(done) >= 4096:
                    yield batch_of(done)
                    done.clear()
        for pieces in first_fit([p for group in waiting.values() for p in group], capacity):
            close(pieces)
        yield batch_of(done)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, each piece with
    a checksum of its ids. The folder of rank files is ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_corpus(spark, root), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
