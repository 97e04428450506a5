"""SentencePiece encoding and decoding of merge-type (BPE) models.

Encoding finds the one token sequence that merging would give without merging
the text.  It walks from left to right, takes the longest vocabulary piece at
each position (all pieces come from one Aho-Corasick pass), and accepts a
piece only if it can stand next to the one before: merging the two pieces'
text alone must give back exactly these two.  Where no piece fits, the
position is marked as failed and the walk backtracks to the next shorter piece.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.storage import worker_copy

SPACE = "▁"
#: Words and neighbouring pieces that a task remembers, and the longest such word.
REMEMBERED, LONGEST = 600_000, 60


class PieceCoder:
    """Encodes and decodes with the vocabulary and scores of one model file."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.text_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.ids, self.scores, self.matcher = {}, {}, ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if i not in self.text_of and not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.text_of[i] = piece.replace(SPACE, " ").encode()
                self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        # The next shorter piece that starts a piece; a single character always does.
        self.shorter = {piece: next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids)
                        for piece in self.ids if len(piece) > 1}
        self.reach = max(map(len, self.ids), default=1)
        self.unknown = model.unk_id()
        # Words merge on their own unless a piece has a space after another character.
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.fitting: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[str, bytes]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none fit."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def fits(self, before: str, piece: str) -> bool:
        """Whether merging leaves the border between two neighbouring pieces alone."""
        pair = before, piece
        known = self.fitting.get(pair)
        if known is None:
            known = self.merged(before + piece) == [part for part in pair if part]
            if len(self.fitting) < REMEMBERED:
                self.fitting[pair] = known
        return known

    def longest(self, word: str, at: int) -> str:
        """The longest piece that starts at ``at``, or a character outside the vocabulary."""
        last, piece = next(self.matcher.iter_long(word[at:at + self.reach]), (0, ""))
        return piece if piece and last + 1 == len(piece) else word[at]

    def split(self, word: str) -> list[str]:
        """The pieces of one word."""
        failed, at, before = 0, 0, ""
        taken: list[str] = []
        known = self.fitting.get
        # As long as longest matches fit side by side, one pass of the matcher gives them all.
        for last, match in self.matcher.iter_long(word):
            if last + 1 != at + len(match) or not (known((before, match)) or self.fits(before, match)):
                break
            taken.append(match)
            at, before = last + 1, match
        if at == len(word):
            return taken
        piece: str | None = self.longest(word, at)
        while True:
            while piece:
                end = at + len(piece)
                if not failed >> end & 1 and self.fits(before, piece):
                    break
                piece = self.shorter.get(piece)
            if piece:
                taken.append(piece)
                if end == len(word):
                    return taken
                at, before, piece = end, piece, self.longest(word, end)
            else:
                failed |= 1 << at
                last = taken.pop()
                at, before, piece = at - len(last), taken[-1] if taken else "", self.shorter.get(last)

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes.get(b, self.unknown) for b in piece.encode()]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(self.text_of.get(i, b"") for i in ids).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text

    def _word(self, word: str) -> tuple[str, bytes]:
        ids = self.encode_word(word)
        entry = ",".join(map(str, ids)), b"".join(map(self.text_of.__getitem__, ids))
        if len(word) <= LONGEST and len(self.known) < REMEMBERED:
            self.known[word] = entry
        return entry

    def encode_decode(self, text: str) -> tuple[str, bytes]:
        """The ids of ``text`` as decimals joined by commas, and what they decode to."""
        if not text:
            return "", b""
        known, word = self.known.get, self._word
        entries = [known(w) or word(w) for w in self.words.findall(SPACE + text.replace(" ", SPACE))]
        return ",".join([e[0] for e in entries]), b"".join([e[1] for e in entries])[1:]

    def encode(self, text: str) -> list[int]:
        joined = self.encode_decode(text)[0]
        return [int(i) for i in joined.split(",")] if joined else []


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` text of every document.

    A NULL text counts as empty, which has no ids and decodes to an empty text.
    """

    memory = docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_copy(memory, lambda: PieceCoder(model_file))
        for batch in batches:
            ids = [coder.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())),
                                              pa.array([coder.decode(i) for i in ids], pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Token count and checksums of the ids and the decoded text of every document.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded text in UTF-8.  NULL texts count as empty.
    """

    memory = docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_copy(memory, lambda: PieceCoder(model_file))
        for batch in batches:
            counts, ids, texts = [], [], []
            for text in batch.column(1).to_pylist():
                joined, decoded = coder.encode_decode(text or "")
                counts.append(joined.count(",") + 1 if joined else 0)
                ids.append(hashlib.sha256(joined.encode()).hexdigest())
                texts.append(hashlib.sha256(decoded).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                              pa.array(texts, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
