"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its words, each weighing the characters
that it covers in the text.  For every sample, each term draws two gamma
variates and a uniform one from its own hash, which with its weight give it a
rank; the term of lowest rank is the sample.  Two documents agree in a sample
with a probability equal to their generalised Jaccard similarity, the shared
weight over the combined weight.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.storage import stored

SAMPLES, ROUND = 32, 8
WORD_BREAK = "[ \\t-\\r]+"


def _uniforms(bits: Column) -> tuple[Column, Column]:
    """Two numbers strictly between 0 and 1 from the halves of a 64-bit hash."""
    return ((F.shiftrightunsigned(bits, 32) + F.lit(0.5)) / F.lit(2.0 ** 32),
            (bits.bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(0.5)) / F.lit(2.0 ** 32))


def _rank(term: Column, log_weight: Column, sample: int) -> Column:
    """Logarithm of the term's rank in one sample; it identifies the term and its weight step."""
    first, second = _uniforms(F.xxhash64(term, F.lit(3 * sample)))
    third, fourth = _uniforms(F.xxhash64(term, F.lit(3 * sample + 1)))
    shift, _ = _uniforms(F.xxhash64(term, F.lit(3 * sample + 2)))
    r = -F.ln(first * second)
    return F.ln(-F.ln(third * fourth)) - r * (F.floor(log_weight / r + shift) - shift + 1)


def signatures(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the ``samples`` of ``text``, an array that is NULL without words.

    Put the rows of one key into one partition first and nothing is shuffled
    here.  The samples are drawn in rounds of :data:`ROUND`, which keeps the
    generated code small enough to be compiled.
    """
    word = F.explode_outer(F.split("text", WORD_BREAK))
    terms = (texts.select(*keys, word.alias("word"))
             .select(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("term"), F.length("word").alias("size"))
             .groupBy(*keys, "term").agg(F.sum("size").alias("size"))
             .select(*keys, "term", F.when(F.col("term").isNotNull(), F.ln(F.col("size").cast("double"))).alias("weight"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // ROUND - 1))).alias("round"))
             .withColumn("term", F.xxhash64("term", "round") + F.when(F.col("term").isNotNull(), 0)))
    names = [f"s{i}" for i in range(ROUND)]
    lowest = [F.min(_rank(F.col("term"), F.col("weight"), i)).alias(name) for i, name in enumerate(names)]
    drawn = terms.groupBy(*keys, "round").agg(*lowest).select(
        *keys, "round", F.when(F.col("s0").isNotNull(), F.array(*(F.hash(F.col(n)) for n in names))).alias("samples"))
    rounds = F.array_sort(F.collect_list(F.when(F.col("samples").isNotNull(), F.struct("round", "samples"))))
    return drawn.groupBy(*keys).agg(rounds.alias("rounds")).select(
        *keys, F.when(F.size("rounds") > 0, F.flatten(F.col("rounds.samples"))).alias("samples"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples; two texts without words are alike, one without is like no other."""
    equal = F.aggregate(F.zip_with(one, other, lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    return (F.when(one.isNull() & other.isNull(), 1.0).when(one.isNull() | other.isNull(), 0.0)
            .otherwise(equal / SAMPLES))


def fingerprint(samples: Column) -> Column:
    """The samples as one string of hexadecimal digits, empty without words."""
    return F.coalesce(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")),
                                   ""), F.lit(""))


def neighbours(sizes: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars``, and the ids before and after it, the last joining up with the first.

    ``sizes`` has distinct ``doc_id``.  The ids are sorted in ranges; only the
    ends of each range, one row a partition, are put together on the driver.
    """
    ranges = stored(sizes.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ranges")
    ends = sorted(ranges.groupBy("part").agg(F.min("doc_id"), F.max("doc_id"),
                                             F.max(F.struct("doc_id", "n_chars")).alias("last")).collect())
    around = [(part, before["last"]["doc_id"], before["last"]["n_chars"], after[1])
              for (part, *_), before, after in zip(ends, ends[-1:] + ends[:-1], ends[1:] + ends[:1])]
    borders = sizes.sparkSession.createDataFrame(around, "part int, last_id long, last_chars long, next_first long")
    order = Window.partitionBy("part").orderBy("doc_id")
    return (ranges.withColumn("before", F.lag("doc_id").over(order)).withColumn("chars_before", F.lag("n_chars").over(order))
            .withColumn("after", F.lead("doc_id").over(order)).join(F.broadcast(borders), "part")
            .select("doc_id", "n_chars", F.coalesce("before", "last_id").alias("before"),
                    F.coalesce("chars_before", "last_chars").alias("chars_before"),
                    F.coalesce("after", "next_first").alias("after")))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react when half of every text is replaced.

    The last half of each text (its length halved, rounded down, in code
    points) is replaced by as many from the start of the next document in
    ``doc_id`` order, or all of it if shorter; the last document takes the first
    one's.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints, and the likeness of the document's fingerprint to the edited
    text's (``near_edited``) and to the next document's (``near_next``).

    NULL texts count as empty.  Rows that repeat a ``doc_id`` are one document,
    with the smallest of their texts; rows without one have no next document
    and are left out.
    """
    texts = (docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.coalesce(F.min("text"), F.lit("")).alias("text")))
    sizes = (docs.where(F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.coalesce(F.min(F.struct("text", F.length("text").cast("long").alias("n")))["n"], F.lit(0)).alias("n_chars")))
    placed = texts.join(stored(neighbours(sizes), "neighbours"), "doc_id")
    heads = placed.select(F.col("before").alias("doc_id"), F.substring("text", F.lit(1), F.floor(F.col("chars_before") / 2).cast("int"))
                          .alias("head"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 2)).cast("int")), "head")
    pairs = placed.join(heads, "doc_id").select("doc_id", "n_chars", "after", "text", edited.alias("edited"))
    both = pairs.select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), "text"),
        F.struct(F.lit(True).alias("edited"), F.col("edited").alias("text")))).alias("t"))
    found = signatures(both.select("doc_id", "t.*"), "doc_id", "edited").groupBy("doc_id").agg(
        F.max(F.when(~F.col("edited"), F.col("samples"))).alias("own"),
        F.max(F.when(F.col("edited"), F.col("samples"))).alias("changed"))
    known = pairs.select("doc_id", "n_chars", "after", F.sha2("edited", 256).alias("edited_sha256"))
    rows = stored(known.join(found, "doc_id"), "signatures")
    following = rows.select(F.col("doc_id").alias("after"), F.col("own").alias("next"))
    return rows.join(following, "after").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
