"""Aligning the tokens of two vocabularies over the same texts.

Both tokenisations of a text are cut at the byte offsets where tokens of both
end.  Between two such cuts lies a group of tokens that stand for the same
bytes.  The last tokens of a group are linked, and counting the links over the
whole corpus tells which tokens of one vocabulary match those of the other.

The texts of a block are aligned together.  The counts of the most frequent
links, a fixed number of them, go to every task.  The rare rest is joined, and as
no rare link has many occurrences, that join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.llm.packing import byte_encoder, read_ranks
from matchmart.llm.storage import stored, worker_copy

#: Characters of text that a task aligns at once; bounds its memory.
BLOCK = 1 << 17
#: Links whose counts every task knows, 17 bytes each.
FREQUENT = 500_000


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For every interval the token of A nearest to the middle of ``low`` to ``high - 1`` that ends together with one of B, or -1."""
    cuts, middle = np.full(len(low), -1), (low + high) // 2
    step, left = 0, np.flatnonzero(low < high)
    while len(left):
        for at in middle[left] - step, middle[left] + step:
            end = a_ends[np.clip(at, low[left], high[left])]
            shared = (at >= low[left]) & (at < high[left]) & (b_ends[np.searchsorted(b_ends, end)] == end)
            cuts[left[shared]] = at[shared]
        step += 1
        left = left[(cuts[left] < 0) & (step <= (high - low)[left] // 2 + 1)]
    return cuts


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The last token of A in every group, in order.

    ``a_ends`` and ``b_ends`` are the end offsets of all tokens, ``low`` and
    ``high`` the first and last token of A in every text.  All intervals are
    divided at the shared end nearest to their middle until none has one inside;
    what is left are the groups.
    """
    found = [high[:0]]
    while len(low):
        cuts = shared_ends(a_ends, b_ends, low, high)
        divided = cuts >= 0
        found.append(high[~divided])
        low, high, cuts = low[divided], high[divided], cuts[divided]
        low, high = np.concatenate([low, cuts + 1]), np.concatenate([cuts, high])
    return np.sort(np.concatenate(found))


class Aligner:
    """Tokenises texts with a byte-level vocabulary (A) and a SentencePiece model (B) and aligns them."""

    def __init__(self, tokenizer_dir: str, piece_file: str) -> None:
        ranks = read_ranks(tokenizer_dir)
        self.a, self.b = byte_encoder(ranks), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(part) for part in self.b_bytes])
        self.a_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.size = max(len(self.a_lengths), len(self.b_lengths))
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)], object)

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of both vocabularies for each text behind a space; none if the text is empty or B doesn't spell it out (A always does)."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = f" {text}"
            yield (self.a(whole), b) if text and b"".join(map(self.b_bytes.__getitem__, b)) == whole.encode() else ([], [])

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """Token counts, groups and links of each text."""
        ids = list(self.tokens(texts))
        n_a, n_b = (np.array([len(pair[side]) for pair in ids]) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(pair[side] for pair in ids), np.int64) for side in (0, 1))
        a_ends, b_ends, stop = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]), np.cumsum(n_a)
        last_a = last_tokens(a_ends, b_ends, (stop - n_a)[n_a > 0], stop[n_a > 0] - 1)
        last_b = np.searchsorted(b_ends, a_ends[last_a])
        links = a[last_a] << 32 | b[last_b]
        # Each group's tokens of A, then its tokens of B, every one with the mark that follows it.
        words = np.empty(len(a) + len(b), np.int64)
        b_before, a_before = np.concatenate([[0], last_b + 1]), last_a + 1
        words[np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(last_a, prepend=-1))] = a
        words[np.arange(len(b)) + np.repeat(a_before, np.diff(last_b, prepend=-1))] = b
        words[last_a + b_before[:-1]] += self.size
        words[last_b + a_before] += 2 * self.size
        at, text_ends, link_ends = 0, np.cumsum(n_a + n_b), np.searchsorted(last_a, stop)
        for i, end in enumerate(text_ends):
            yield (int(n_a[i]), int(n_b[i]), "".join(self.names[words[at:end]])[:-1],
                   links[link_ends[i - 1] if i else 0:link_ends[i]].tobytes())
            at = end


def blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Where each block of texts starts, and its texts."""
    start, block, size = 0, [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK:
            yield start, block
            start, block, size = start + len(block), [], 0
    if block:
        yield start, block


def aligned(docs: DataFrame, tokenizer_dir: str, piece_file: str) -> DataFrame:
    """The token groups of every document.

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of both vocabularies;
    ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``; and ``links``, a little-endian
    64-bit integer per group: the last id of A, shifted by 32 bits, and that of B.
    A NULL or empty text, and one that its tokens don't spell out, has none.
    """
    memory = docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_copy(memory, lambda: Aligner(tokenizer_dir, piece_file))
        for batch in batches:
            for start, texts in blocks(batch.column(1)):
                rows = list(aligner.align(texts))
                columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate([pa.int64(), pa.int64(), pa.string(), pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *columns], ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, groups string, links binary")


def link_counts(texts: DataFrame) -> DataFrame:
    """``link, n, best``: how often each link occurs, and whether no link of the same id of B occurs more often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(n, pa.int64())], ["link", "n"])

    counts = texts.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("b", F.col("link").bitwiseAND(0xFFFFFFFF)), "link-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))


def link_scores(texts: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts and drop their links.

    ``count_sum`` adds up how often each link of the text occurs in all texts,
    and ``n_best`` counts the links that are the most frequent of their id of B.
    """
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "token-groups")
    counts = stored(link_counts(texts), "links")
    top = counts.orderBy(F.desc("n"), "link").limit(frequent).toArrow()
    last = (top["n"][-1].as_py(), top["link"][-1].as_py()) if len(top) else (2**63 - 1, 0)
    top = top.sort_by("link")
    known = texts.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("link", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = known.value
        for batch in batches:
            sums, rest = [], []
            for text in batch.column("links").to_pylist():
                own = np.frombuffer(text, np.int64)
                at = np.minimum(np.searchsorted(links, own), max(len(links) - 1, 0))
                found = links[at] == own if len(links) else np.zeros(len(own), bool)
                sums.append((int(best[at[found]].sum()), int(n[at[found]].sum())))
                rest.append(own[~found])
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns("links").columns, pa.array([s[0] for s in sums], pa.int64()),
                 pa.array([s[1] for s in sums], pa.int64()), pa.array(rest, pa.list_(pa.int64()))],
                [*batch.drop_columns("links").schema.names, "n_best", "count_sum", "rest"])

    sums = T.StructType.fromDDL("n_best long, count_sum long, rest array<long>")
    scored = stored(texts.mapInArrow(run, T.StructType([*texts.drop("links").schema, *sums])), "frequent-links")
    rare = counts.where((F.col("n") < last[0]) | (F.col("n") == last[0]) & (F.col("link") > last[1]))
    others = (scored.select("row", F.explode("rest").alias("link")).join(rare, "link")
              .groupBy("row").agg(F.sum("best").alias("rare_best"), F.sum("n").alias("rare_sum")))
    return (scored.join(others, "row", "left").na.fill(0, ["rare_best", "rare_sum"])
            .withColumn("n_best", F.col("n_best") + F.col("rare_best")).withColumn("count_sum", F.col("count_sum") + F.col("rare_sum"))
            .drop("row", "rest", "rare_best", "rare_sum"))


def alignment_digests(docs: DataFrame, tokenizer_dir: str, piece_file: str) -> DataFrame:
    """What the alignment of each document looks like, without its ids.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum`` and
    ``groups_sha256``, which is over the ids of the groups and empty without tokens.
    """
    texts = aligned(docs, tokenizer_dir, piece_file).select(
        "doc_id", "n_a", "n_b", (F.octet_length("links") / 8).cast("long").alias("n_groups"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links")
    return link_scores(texts).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                                     "groups_sha256")
