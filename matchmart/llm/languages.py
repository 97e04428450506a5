"""Language identification by a small convolutional network over bytes.

A text is cut into windows of :data:`WINDOW` bytes.  Each byte becomes a
short vector; filters of several widths slide over the window; the largest
response of each filter feeds a softmax over the languages.  The text's
probabilities are the mean over all its windows, weighted by their length.
The network is trained with numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Numbers per byte, and filters of each width.
BYTE_SIZE, FILTERS = 8, 12
#: Label of texts without any letter.
UNDETERMINED = "und"

#: Letters, and the few numbers such as ½ that are not digits.
_LETTER = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    return any(any(map(str.isalpha, found.group())) for found in _LETTER.finditer(text))


@dataclass
class Network:
    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes under each filter position, and all filters' responses there."""
        vectors = self.bytes[windows]
        reach = max(WIDTHS)
        spans = windows.shape[1] - reach + 1
        under = np.concatenate([vectors[:, i:i + spans] for i in range(reach)], axis=2)
        return under, (under.reshape(-1, under.shape[2]) @ self.filters).reshape(len(windows), spans, -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = np.maximum(self.responses(windows)[1].max(axis=1) + self.bias, 0)
        return softmax(best @ self.weights + self.offset)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text in rows of :data:`WINDOW` bytes, the last padded with zeros, and their lengths."""
    rows = max(1, -(-len(text) // WINDOW))
    padded = np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)
    return padded, np.minimum(WINDOW, len(text) - WINDOW * np.arange(rows))


def train(texts: list[bytes], labels: list[str], epochs: int = 6, seed: int = 1) -> Network:
    """Fit a network on windows of the labelled ``texts`` by Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows = np.concatenate([windows_of(text)[0] for text in texts])
    answers = np.repeat([languages.index(label) for label in labels], [len(windows_of(text)[0]) for text in texts])
    reach, count = max(WIDTHS), FILTERS * len(WIDTHS)
    mask = np.repeat(np.array([[i < width for width in WIDTHS] for i in range(reach)]), FILTERS, axis=1)
    mask = np.repeat(mask, BYTE_SIZE, axis=0).astype(np.float32)
    normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    net = Network(languages, normal(256, BYTE_SIZE, scale=0.5), normal(reach * BYTE_SIZE, count, scale=0.3) * mask,
                  np.zeros(count, np.float32), normal(count, len(languages), scale=0.2),
                  np.zeros(len(languages), np.float32))
    values = [net.bytes, net.filters, net.bias, net.weights, net.offset]
    mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            batch, truth = windows[rows], answers[rows]
            under, response = net.responses(batch)
            place = response.argmax(axis=1)
            best = np.take_along_axis(response, place[:, None], 1)[:, 0] + net.bias
            active = np.maximum(best, 0)
            error = softmax(active @ net.weights + net.offset)
            error[np.arange(len(rows)), truth] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (best > 0)
            seen = under[np.arange(len(rows))[:, None], place]
            spread = (back[:, :, None] * net.filters.T).reshape(len(rows), count, reach, BYTE_SIZE)
            byte = batch[np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(reach)]
            to_bytes = np.zeros_like(net.bytes)
            np.add.at(to_bytes, byte, spread)
            step += 1
            for value, gradient, m, s in zip(values, (to_bytes, np.einsum("bfd,bf->df", seen, back) * mask,
                                                      back.sum(0), active.T @ error, error.sum(0)), mean, square):
                m += 0.1 * (gradient - m)
                s += 0.001 * (gradient ** 2 - s)
                value -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(labelled: DataFrame, per_language: int = 600, sample_chars: int = 2000) -> Network:
    """Train on at most ``per_language`` rows of each language, chosen by hash.

    ``labelled``: ``text``, ``lang``.  Rows without a language or a letter are
    left out, and each sampled text counts with its first ``sample_chars``
    characters.  Without any labelled row there is no language to learn, and
    every text will be :data:`UNDETERMINED`.
    """
    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", F.substring("text", 1, sample_chars).alias("text"), F.xxhash64("text").alias("order"),
                    (F.spark_partition_id() % 64).alias("part")))
    # the first of the firsts: no task sorts all texts of a common language
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order", "text"))
        rows = rows.withColumn("place", place).where(F.col("place") <= per_language)
    found = rows.select("lang", "text").collect() or [(UNDETERMINED, "")]
    return train([text.encode() for _, text in found], [language for language, _ in found])


def with_language(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` from the whole text.

    A NULL text, or one without a letter, is :data:`UNDETERMINED` with score 0;
    only those have that score.
    All rows and columns stay, but columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(batch.schema.names.index("text")).to_pylist():
                if text is None or not has_letter(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                windows, sizes = windows_of(text.encode())
                total = sum(sizes[i:i + 16] @ network.probabilities(windows[i:i + 16])
                            for i in range(0, len(windows), 16)) / sizes.sum()
                names.append(network.languages[int(total.argmax())])
                scores.append(min(1.0, float(total.max())))
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column(
                "score", pa.array(scores, pa.float64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Every fourth document by the checksum of its id is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
