"""How far the word use of a corpus' sources differs within each language.

Every source of a language is described by the shares of the language's common
terms in its texts.  Two reports follow: the divergence between every two
sources, and the terms that a source uses more than its language does.

Documents are counted where they are read, and only one sparse row per source
and term leaves a task.  The sums of the sources are then compared in blocks of
terms, so neither a task nor the driver needs a whole vocabulary.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.storage import stored

#: ASCII bytes other than letters stand between terms; capitals become small letters.
LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256)).lower()
#: Counts that a task gathers before it passes them on.
GATHERED = 1_000_000
#: Terms that are compared in one task, on average.
BLOCK_TERMS = 8192


def labelled(docs: DataFrame) -> DataFrame:
    """``lang``, ``source`` and ``text`` with NULLs as empty strings."""
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in every source, and documents with it in every language (there ``source`` is NULL)."""
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    holders: dict[tuple[str, None], Counter] = defaultdict(Counter)
    size = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms, used, held = text.encode().translate(LETTERS).split(), uses[lang, source], holders[lang, None]
            size -= len(used) + len(held)
            used.update(terms)
            held.update(set(terms))
            size += len(used) + len(held)
            if size > GATHERED:
                yield from count_rows(uses | holders)
                uses.clear()
                holders.clear()
                size = 0
    yield from count_rows(uses | holders)


def count_rows(counts: dict[tuple[str, str | None], Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in counts.items():
        columns = [lang] * len(terms), [source] * len(terms), list(terms), list(terms.values())
        kinds = pa.string(), pa.string(), pa.binary(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n"])


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, term, n``: how often each source uses the terms that ``min_docs`` documents of its language hold."""
    in_lang = Window.partitionBy("term", "lang").orderBy("source")
    return (docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term binary, n long")
            .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
            .withColumn("docs", F.first("n").over(in_lang)).where((F.col("docs") >= min_docs) & F.col("source").isNotNull())
            .select("lang", "source", F.col("term").cast("string").alias("term"), "n"))


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares of the counted terms in billionths, rounded down, and at least 1."""
    left, below, billionths = counts + 1, np.maximum(total + terms, 1), 0
    for _ in range(3):  # long division, three digits at a time, stays within 64 bits
        left = left * 1000
        billionths, left = billionths * 1000 + left // below, left % below
    return 1 + billionths


def compared(rows: pa.Table, top_terms: int) -> pa.Table:
    """Divergences within one block of a language's terms.

    Every source has a row without a term that holds its total.  Part ``pair`` is
    each pair's sum over the block, part ``term`` the block's leading terms of each source.
    """
    given = rows["term"].is_valid()
    used, sources = rows.filter(given), rows.filter(pc.invert(given)).sort_by("source")
    names = sources["source"].combine_chunks()
    terms = pc.unique(used["term"])
    terms = terms.take(pc.sort_indices(terms))
    table = np.zeros((len(names), len(terms)), np.int64)
    table[pc.index_in(used["source"], names).to_numpy(), pc.index_in(used["term"], terms).to_numpy()] = used["n"].to_numpy()
    lang, size, lang_total = (rows[c][0].as_py() for c in ("lang", "terms", "lang_total"))
    own = shares(table, sources["n"].to_numpy()[:, None], size)
    usual = shares(table.sum(axis=0), np.int64(lang_total), size)

    found = [("pair", i, names, np.delete(np.arange(len(names)), i), np.delete(((p - own) ** 2 // own).sum(axis=1), i))
             for i, p in enumerate(own)]
    for i, p in enumerate(own):
        at = np.flatnonzero((table[i] > 0) & (p > usual))
        values = (p[at] - usual[at]) ** 2 // usual[at]
        first = np.lexsort((at, -values))[:top_terms]
        found.append(("term", i, terms, at[first], values[first]))
    return pa.concat_tables(
        pa.table({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(at)), "source": pa.repeat(names[i], len(at)),
                  "part": pa.repeat(part, len(at)), "item": items.take(pa.array(at)), "value": pa.array(values, pa.int64())})
        for part, i, items, at, values in found)


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence between the sources of each language, and each source's marked terms.

    Terms are runs of letters and of characters outside ASCII; ``A``-``Z`` count
    as lower case.  A language keeps the terms that at least ``min_docs`` of its
    documents hold.  Shares are smoothed by one occurrence and counted in
    billionths; the divergence of share ``p`` from ``q`` is ``(p - q)² / q``, all
    rounded down in whole numbers.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every
    other source of the language with the divergence summed over all kept terms.
    Part ``term`` has the ``top_terms`` terms that the source uses more than its
    language, with their divergence from it.  Rank 1 is the largest value; ties
    go to the item that sorts first.

    NULL languages, sources and texts count as empty strings.  A source whose
    texts have no kept term is compared like any other; a language without kept
    terms has pairs of value 0.  Repeated documents count each time, and no
    documents give no rows.
    """
    docs = labelled(docs)
    counts = stored(term_counts(docs, min_docs), "term-counts")
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    langs = stored(docs.select("lang").distinct().join(sizes, "lang", "left").na.fill(0)
                   .withColumn("blocks", F.ceil(F.greatest("terms", F.lit(1)) / BLOCK_TERMS)), "language-totals")
    totals = (docs.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").na.fill(0)
              .withColumn("term", F.lit(None).cast("string")).join(langs, "lang")
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    used = counts.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    found = stored(used.unionByName(totals).groupBy("lang", "block").applyInArrow(
        lambda rows: compared(rows, top_terms), "lang string, source string, part string, item string, value long"), "divergences")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return ranked(pairs).unionByName(ranked(found.where("part = 'term'")).where(F.col("rank") <= top_terms))
