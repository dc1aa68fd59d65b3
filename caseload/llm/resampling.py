"""Draws the documents that look most like a target, by importance weights of hashed word runs.

Each run of one to three words falls into a bucket of its hash. How much more often a bucket occurs in the target
than in the corpus is its gain, and a document's weight is the sum of its runs' gains. Noise that depends only on
a document's id is added, so that taking the highest scores is the same as drawing by weight without replacement.
Both tables are counted as a whole; what leaves a task are its counts of the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm import arrow
from caseload.llm.decontamination import TO_WORDS
from caseload.session import scratch_dir

BUCKETS = 10_000
PERCENT, SEED, LEAST_WORDS = 5, 42, 20
#: Three words between single spaces, and the runs of one and two that they begin with.
RUNS = regex.compile(rb" ((([^ ]+) [^ ]+) [^ ]+)(?= )")
#: Longer texts are scanned piece by piece.
PIECE = 1 << 20


def word_runs(text: bytes) -> Iterator[tuple[int, Iterator[bytes]]]:
    """All runs of one to three words of a text, for each of its pieces, with the piece's number of words.

    The last two words of a piece are put before the next one, so that runs across the border are found there.
    """
    text, start, before = text.translate(TO_WORDS), 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        if words := text[start:end].split():
            count, seen = len(words), len(before)
            words = before + words
            # Two marks stand for the words that the last ones lack; runs with them are left out.
            three, two, one = zip(*RUNS.findall(b" %b | | " % b" ".join(words), overlapped=True), strict=True)
            yield count, chain(one[seen:], two[max(seen - 1, 0) : -1], three[:-2])
            before = words[-2:]
        start = end


def _buckets(runs: Iterator[bytes], buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, runs), np.int64) % buckets


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for text in arrow.values(batch.column(0)):
            for _, runs in word_runs(text):
                counts += np.bincount(_buckets(runs, buckets), minlength=buckets)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "count"])


def bucket_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    found = docs.select(arrow.utf8(docs, text).alias("content")).mapInArrow(partial(_count, buckets=buckets), "bucket bigint, count bigint")
    counts = np.zeros(buckets, np.int64)
    for bucket, count in found.groupBy("bucket").agg(F.sum("count")).collect():
        counts[bucket] = count
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, with one added to all counts."""
    own, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(target.tolist(), corpus.tolist(), strict=True)
    return np.array([floor(1000 * log((t + 1) * own / ((s + 1) * wanted))) for t, s in pairs], np.int64)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    document: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = PERCENT,
    seed: int = SEED,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per row of `docs`: its id, n_features, weight, score and rank.

    Words are runs of digits, letters and all that is not ASCII, with A-Z in lower case. Of the rows with at least
    `least_words` words, `percent` in a hundred are drawn, rounded down, and ranked from 1: those with the highest
    scores, and of equal ones those with smaller ids. All others have a NULL rank. NULL and empty texts have no
    features and the weight 0. Repeated rows all count, and each may be drawn. A NULL id counts as empty text.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))

    def weigh(content: bytes) -> tuple[int, int, int]:
        words = features = weight = 0
        for count, runs in word_runs(content):
            found = _buckets(runs, buckets)
            words, features, weight = words + count, features + len(found), weight + int(gains[found].sum())
        return words, features, weight

    found = arrow.for_each(arrow.utf8(docs, text), weigh, {"n_words": "bigint", "n_features": "bigint", "weight": "bigint"})
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(docs[document].cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    weighed = docs.select(docs[document].alias("document"), noise.alias("noise"), found.alias("found"))
    folder = scratch_dir(spark, "weights")
    weighed.select("document", "noise", "found.*").write.parquet(folder)

    # Rows are put in order over all partitions, and numbered by the rows of the partitions before theirs.
    may = F.col("n_words") >= least_words
    scored = spark.read.parquet(folder).withColumn("may", may).withColumn("score", F.col("weight") + F.col("noise"))
    order = F.desc("may"), F.desc("score"), F.asc("document")
    ordered = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    folder = scratch_dir(spark, "ranks")
    ordered.write.parquet(folder)
    ordered = spark.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("may").alias("may"))
    drawn = (parts.agg(F.sum("may")).first()[0] or 0) * percent // 100
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(parts, "part").select(
        F.col("document").alias(document), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )
