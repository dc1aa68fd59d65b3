"""Scores texts with a two-word language model, mixed by deleted interpolation.

The probability of a word after another is a mixture of its share among the words that followed there, and of
its smoothed share among all words. The more often the first word was seen, the more its own statistics can be
trusted, so each class of frequency has a weight of its own. The weights are learned by expectation-maximisation
on counts from which the very occurrence that is judged has been deleted.

The corpus has about as many different word pairs as words, so pairs are exchanged in bulk: documents are dealt
into chunks, a chunk sends each of its words and pairs once to the bucket of its hash, and gets the corpus's
count back. A word or pair that is frequent everywhere costs one entry a chunk.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from caseload.llm import arrow
from caseload.session import scratch_dir

CHUNK_BYTES = 8 << 20
#: What stands before the first word and behind the last one; no word has white space.
START, END = (xxh64_intdigest(mark, 0) for mark in (b" start", b" end"))
#: Classes of how often the first word of a pair was seen, by powers of two; class 0 was never seen.
CLASSES = 48
#: The ratio of the two shares is put into steps of an eighth of a power of two to learn the weights.
STEPS, STEP_RANGE = 8, 96
ROUNDS = 200


class Words(NamedTuple):
    """The words of a chunk: for each word its number among the chunk's different words, and for its pair."""

    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    word_of: np.ndarray
    pairs: np.ndarray
    pair_of: np.ndarray


def _read_words(texts: Iterable[bytes]) -> Words:
    """All tokens of the texts one after the other: their words in lower case, each text followed by an end."""
    tokens, lengths = [], []
    for text in texts:
        words = text.lower().split()
        lengths.append(len(words) + 1)
        tokens.append(np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words)))
        tokens.append(np.array([END], np.uint64))
    token = np.concatenate(tokens) if tokens else np.zeros(0, np.uint64)
    lengths = np.array(lengths, np.int64)
    starts = np.cumsum(lengths) - lengths
    before = np.roll(token, 1)
    before[starts] = START
    pair = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (token * np.uint64(0xC2B2AE3D27D4EB4F))
    pair = (pair ^ (pair >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return Words(starts, lengths, *np.unique(np.append(token, np.uint64(START)), return_inverse=True), *np.unique(pair, return_inverse=True))


REQUEST = "bucket bigint, chunk bigint, pairs boolean, hashes binary, counts binary"
REPLY = "chunk bigint, bucket bigint, pairs boolean, counts binary, different bigint, total bigint"


def _ask(table: pa.Table, buckets: int) -> pa.Table:
    """What a chunk holds, for each bucket: the hashes of its words and pairs, with their training counts."""
    chunk = table["chunk"][0].as_py()
    found = _read_words(text for c in table["content"].chunks for text in arrow.values(c))
    trained = np.repeat(~table["held_out"].to_numpy(), found.lengths)
    texts = np.count_nonzero(~table["held_out"].to_numpy())
    borders = [bucket * (1 << 64) // buckets for bucket in range(1, buckets)]
    rows = []
    for pairs, hashes, number in ((False, found.words, found.word_of[:-1]), (True, found.pairs, found.pair_of)):
        counts = np.bincount(number[trained], minlength=len(hashes)).astype("<u8")
        if not pairs:
            counts[found.word_of[-1]] = texts
        cuts = [0, *np.searchsorted(hashes, np.array(borders, np.uint64)), len(hashes)]
        for bucket, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if low < high:
                steps = np.diff(hashes[low:high], prepend=np.uint64(0))
                rows.append((bucket, chunk, pairs, arrow.planes(steps), arrow.planes(counts[low:high])))
    kinds = pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.table(columns, ["bucket", "chunk", "pairs", "hashes", "counts"])


def _count(table: pa.Table) -> pa.Table:
    """The corpus's counts of all that a bucket was asked for, and the number and sum of its words' counts."""
    rows, replies = table.to_pylist(), []
    for pairs in (False, True):
        asked = [row for row in rows if row["pairs"] == pairs]
        if not asked:
            continue
        hashes = [np.cumsum(arrow.from_planes(row["hashes"], "<u8"), dtype=np.uint64) for row in asked]
        different, number = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.zeros(len(different), "<u8")
        np.add.at(counts, number, np.concatenate([arrow.from_planes(row["counts"], "<u8") for row in asked]))
        ends = np.cumsum([len(h) for h in hashes])
        for row, part in zip(asked, np.split(counts[number], ends[:-1]), strict=True):
            replies.append((row["chunk"], row["bucket"], pairs, arrow.planes(part), 0, 0))
        if not pairs:
            words = counts[different != START]
            replies.append((-1, asked[0]["bucket"], pairs, b"", np.count_nonzero(words), int(words.sum())))
    kinds = pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64()
    columns = [pa.array(c, kind) for c, kind in zip(zip(*replies, strict=True), kinds, strict=True)]
    return pa.table(columns, ["chunk", "bucket", "pairs", "counts", "different", "total"])


def _classes(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts.astype(float))[1], CLASSES - 1)


def _shares(pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The pair's share after its first word, over the word's smoothed count; 0 where there is none."""
    return np.divide(pair, before * (word + 0.5), out=np.zeros(len(pair)), where=(pair > 0) & (before > 0))


PROFILE = "held_out boolean, n_tokens bigint, n_known bigint, word_logs double, classes binary, shares binary, cells array<bigint>, weights array<bigint>, different bigint, total bigint"


def _profile(texts: pa.Table, replies: pa.Table, kind: pa.DataType) -> pa.Table:
    """All that a text's probability depends on but the weights; then a row of what the weights depend on."""
    rows = []
    if not len(texts):
        for row in replies.to_pylist():
            rows.append((None, None, 0, 0, 0.0, b"", b"", [], [], row["different"], row["total"]))
    else:
        found = _read_words(text for c in texts["content"].chunks for text in arrow.values(c))
        parts = sorted(replies.to_pylist(), key=lambda row: row["bucket"])
        words, pairs = (
            np.concatenate([arrow.from_planes(row["counts"], "<u8") for row in parts if row["pairs"] == which]).astype(float)
            for which in (False, True)
        )
        word, pair = words[found.word_of[:-1]], pairs[found.pair_of]
        before = np.roll(word, 1)
        before[found.starts] = words[found.word_of[-1]]
        classes, shares = _classes(before).astype(np.uint8), _shares(pair, before, word).astype("<f4")
        held_out = texts["held_out"].to_pylist()
        known, logs = np.add.reduceat(word > 0, found.starts, dtype=np.int64), np.add.reduceat(np.log10(word + 0.5), found.starts)
        # A text's probability doesn't depend on the order of its factors, and sorted ones take less room.
        order = np.lexsort((shares, classes, np.repeat(np.arange(len(texts)), found.lengths)))
        sorted_classes, sorted_shares = classes[order], shares[order]
        for k, document in enumerate(texts["document"].to_pylist()):
            own = slice(found.starts[k], found.starts[k] + found.lengths[k])
            packed = sorted_classes[own].tobytes(), arrow.planes(sorted_shares[own])
            rows.append((document, held_out[k], int(found.lengths[k]), known[k], logs[k], *packed, [], [], 0, 0))
        # The occurrence that is judged is taken out of all counts.
        trained = np.repeat(~texts["held_out"].to_numpy(), found.lengths)
        word, pair, before = word[trained] - 1, pair[trained] - 1, before[trained] - 1
        left = _shares(pair, before, word)
        step = np.floor(np.log2(left, out=np.full(len(left), -np.inf), where=left > 0) * STEPS)
        step = np.where(left > 0, np.clip(step, -STEP_RANGE * STEPS + 1, 0), -STEP_RANGE * STEPS).astype(np.int64)
        cells, weights = np.unique(_classes(before) * 1000 - step, return_counts=True)
        rows.append((None, None, 0, 0, 0.0, b"", b"", cells.tolist(), weights.tolist(), 0, 0))
    big, packed, several = pa.int64(), pa.binary(), pa.list_(pa.int64())
    kinds = kind, pa.bool_(), big, big, pa.float64(), packed, packed, several, several, big, big
    names = ["document", *(field.split()[0] for field in PROFILE.split(", "))]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def learn_weights(cells: Iterable[tuple[int, int]], scale: float) -> np.ndarray:
    """The weight of the pair's share for each class, by expectation-maximisation.

    `cells` are (1000 * class - step, count); `scale` turns a step's value into the ratio of the two shares.
    """
    weights = np.zeros(CLASSES)
    cells = np.array(list(cells), np.int64).reshape(-1, 2)
    classes, steps = np.divmod(cells[:, 0], 1000)
    ratios = np.where(steps < STEP_RANGE * STEPS, 2.0 ** ((0.5 - steps) / STEPS) * scale, 0.0)
    for number in np.unique(classes[classes > 0]):
        ratio, count = ratios[classes == number], cells[classes == number, 1]
        weight = 0.5
        for _ in range(ROUNDS):
            weight = np.average(weight * ratio / (weight * ratio + 1 - weight), weights=count)
            weight = min(weight, 1 - 1e-6)
        weights[number] = weight
    return weights


def score_texts(docs: DataFrame, held_out: Column, document: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Learns from the rows where `held_out` is not true, and scores all. Tokens are the words, which are runs of
    anything but ASCII white space with A-Z in lower case, and one end. `base_score` is the log10 probability of
    the text under the smoothed shares of single words, `score` that under the mixture. `n_known` counts tokens
    that the training texts hold. NULL texts are empty and have the end only; repeated rows all count.
    """
    content = arrow.utf8(docs, text)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    chunk = F.pmod(F.xxhash64(document, text), F.lit(chunks)).alias("chunk")
    held = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(chunk, docs[document].alias("document"), held, content.alias("content"))
    kind = docs.schema[document].dataType
    arrow_kind = to_arrow_type(kind)

    def ask(table: pa.Table) -> pa.Table:
        return _ask(table, chunks)

    def profile(texts: pa.Table, replies: pa.Table) -> pa.Table:
        return _profile(texts, replies, arrow_kind)

    asked = texts.groupBy("chunk").applyInArrow(ask, REQUEST)
    replies = asked.groupBy("bucket").applyInArrow(_count, REPLY)
    both = texts.groupBy("chunk").cogroup(replies.groupBy("chunk"))
    folder = scratch_dir(docs.sparkSession, "word-profiles")
    both.applyInArrow(profile, f"document {kind.simpleString()}, {PROFILE}").write.parquet(folder)
    profiles = docs.sparkSession.read.parquet(folder)

    words = profiles.agg(F.sum("different"), F.sum("total")).first()
    total = words[1] or 0
    scale = total + 0.5 * ((words[0] or 0) + 1)
    cells = profiles.select(F.inline(F.arrays_zip("cells", "weights"))).groupBy("cells").agg(F.sum("weights"))
    weights = learn_weights(cells.toLocalIterator(), scale)

    def gain(row: dict) -> tuple[float]:
        weight = weights[np.frombuffer(row["classes"], np.uint8)]
        return (float(np.log10(weight * scale * arrow.from_planes(row["shares"], "<f4") + 1 - weight).sum()),)

    base = F.col("word_logs") - F.col("n_tokens") * F.lit(float(np.log10(scale)))
    mixed = arrow.for_each(F.struct("classes", "shares"), gain, {"log": "double"})
    return profiles.filter("n_tokens > 0").withColumn("gain", mixed).select(
        F.col("document").alias(document),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain.log")).alias("score"),
    )
