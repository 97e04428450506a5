"""Packing tokenised documents into sequences of fixed length.

The documents' token ids form one long stream that is cut into windows.  A
first pass tokenises every document, stores the ids, and numbers them within
their partition; the totals of the partitions, one number each, give every
partition its place in the stream.  A second pass cuts the stored ids at the
window borders, so a document that crosses a border leaves a piece on each side.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.storage import in_parts, stored, worker_copy

#: Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space and the word after it.  The split pattern always breaks where
#: white space follows another character, so these chunks tokenise on their own.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Chunks whose ids a task remembers, and the longest of them.
REMEMBERED, LONGEST = 400_000, 40


class ChunkIds(dict):
    """16-bit ids of chunks, remembered for the next time; ``added`` tokens have ids of their own wherever they stand."""

    def __init__(self, encode: Callable[[str], list[int]], added: dict[str, int]) -> None:
        super().__init__()
        self.encode = encode
        self.added = {token: array("H", [number]).tobytes() for token, number in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.border = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def __missing__(self, chunk: str) -> bytes:
        ids = array("H", self.encode(chunk)).tobytes()
        if len(chunk) <= LONGEST and len(self) < REMEMBERED:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(self.added[part] if i % 2 else b"".join(map(self.__getitem__, CHUNK.findall(part)))
                        for i, part in enumerate(self.border.split(text)))


def read_ranks(tokenizer_dir: str) -> dict[bytes, int]:
    """Tokens of the byte-level vocabulary, without its added ones, and their ids."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def added_tokens(tokenizer_dir: str) -> dict[str, int]:
    """Tokens that are looked for in the text before it is cut into words, with their ids."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def token_streams(docs: DataFrame, tokenizer_dir: str, end_id: int) -> DataFrame:
    """Ids of every document with ``end_id`` last, numbered within the partition that read it."""

    memory = docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = worker_copy(memory, lambda: ChunkIds(byte_encoder(read_ranks(tokenizer_dir)), added_tokens(tokenizer_dir)))
        part, at = TaskContext.get().partitionId(), 0
        end = array("H", [end_id]).tobytes()
        for batch in in_parts(batches):
            rows = [ids.of(text or "") + end for text in batch.column(1).to_pylist()]
            lengths = np.array([len(row) // 2 for row in rows], np.int64)
            starts = at + np.cumsum(lengths) - lengths
            at += int(lengths.sum())
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int32()), batch.column(0),
                                              pa.array(starts), pa.array(rows, pa.binary())],
                                             ["part", "doc_id", "at", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "part int, doc_id long, at long, ids binary")


def packed(docs: DataFrame, tokenizer_dir: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens without gaps.

    Returns a row per piece: ``doc_id``; ``start``, the document's ids before
    the piece; ``length``; ``ids``, little-endian unsigned 32-bit integers;
    ``doc_tokens``, all ids of the document with its end id; ``sequence_id``
    and ``offset`` in that sequence.  Only the last sequence can be short.  A
    NULL or empty text is its end id alone; rows without a ``doc_id`` and
    repeated rows are packed like any other.
    """
    streams = stored(token_streams(docs, tokenizer_dir, end_id), "token-streams")
    totals = sorted(streams.groupBy("part").agg(F.sum(F.octet_length("ids") / 2).cast("long")).collect())
    before = itertools.accumulate((total for _, total in totals), initial=0)
    places = {part: place for (part, _), place in zip(totals, before)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for part, doc_id, at, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, np.uint16).astype("<u4")
                at += places[part]
                cuts = [0, *range(length - at % length, len(ids), length), len(ids)]
                rows += [(doc_id, a, b - a, ids[a:b].tobytes(), len(ids), (at + a) // length, (at + a) % length)
                         for a, b in itertools.pairwise(cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE_TYPES)] if rows else
                [pa.array([], kind) for kind in PIECE_TYPES], PIECE_COLUMNS)

    return streams.select("part", "doc_id", "at", "ids").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


PIECE_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
