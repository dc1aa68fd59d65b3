"""Removes passages that occur more than once in a corpus, by suffix order and longest previous factors.

A byte goes if a string of `length` bytes that covers it also starts somewhere else. Sorting all suffixes of a
large corpus at once would move it many times over, so the suffixes are first dealt out by content:

1. A start is assigned to an anchor, the smallest hash of a short gram inside its string. Equal strings have
   equal anchors at equal distances, so only suffixes of the same anchor need comparing. Neighbouring starts
   mostly share their anchor and form a region.
2. Regions are counted by their hashes. Most anchors occur once and drop out here, and a region that occurs
   twice is repeated as a whole. What remains are the edges of repeated passages.
3. The text of these regions goes to the task of its anchor. There the suffixes are sorted, and the nearest
   smaller positions before and after a suffix tell whether its string occurs earlier.

An anchor with very many different regions, as thousands of slightly changed copies make it, has each of its
strings counted by hash instead, which Spark can add up before the shuffle and deal out evenly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrow
from caseload.llm.columns import free_name
from caseload.session import scratch_dir

LENGTH = 400
GRAM = 16
#: Bytes whose suffixes are looked at in one go; their positions fit into the low bits of a hash.
PIECE, POSITION_BITS = 1 << 18, 20
#: An anchor with more different regions than this is resolved by counting hashes.
CROWDED = 50_000


@lru_cache(1)
def _hashing() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd number and of its inverse modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C17 | 3
    size = 1 << POSITION_BITS
    powers = [np.cumprod(np.full(size, b % (1 << 64), np.uint64)) for b in (base, pow(base, -1, 1 << 64))]
    return np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64), *powers


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


#: The hashes of the anchor and of the whole region, its first start, its number of starts, and how far the
#: anchor lies behind the first start.
REGION = dict.fromkeys(("anchor", "region", "start", "starts", "ahead"), "array<bigint>")


class Hashes:
    """Hashes of any substring of a piece of text, each from two sums."""

    def __init__(self, piece: bytes):
        numbers, powers, self.inverse = _hashing()
        self.sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(numbers[np.frombuffer(piece, np.uint8)] * powers[: len(piece)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every window, from running minima to both sides of every width-th value."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def regions(text: bytes, length: int) -> tuple[list[int], ...]:
    """The regions of a text, as the lists of REGION."""
    found: tuple[list[int], ...] = ([], [], [], [], [])
    gram = min(GRAM, length)
    for at in range(0, len(text) - length + 1, PIECE):
        piece = text[at : at + PIECE + length - 1]
        hashes = Hashes(piece)
        grams = hashes(slice(0, len(piece) - gram + 1), slice(gram, None))
        low = np.uint64((1 << POSITION_BITS) - 1)
        keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_window_minima(keyed, length - gram + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        count = np.diff(first, append=len(anchors))
        anchor = anchors[first]
        whole = hashes(first, first + count + length - 1)
        new = grams[anchor].view(np.int64), whole.view(np.int64), first + at, count, anchor - first
        for values, more in zip(found, new, strict=True):
            values.extend(more.tolist())
    return found


def repeated_suffixes(suffixes: list[tuple[bytes, int]], keep_first: bool) -> set[int]:
    """The positions in `suffixes` whose string also stands at a smaller position, or at any other one.

    In suffix order, the longest previous factor of a suffix is shared with the nearest smaller position before
    or after it. As all strings are cut to one length, equal ones are neighbours sorted by position, so the
    nearest smaller position is the one just before, and the nearest larger one the one just after.
    """
    found = set()
    for (string, position), (next_string, next_position) in pairwise(sorted(suffixes)):
        if string == next_string:
            found.add(next_position)
            if not keep_first:
                found.add(position)
    return found


def _compared(members: list[dict], length: int, keep_first: bool) -> Iterator[tuple[int, int, int]]:
    """The spans (key, first byte, end) of repeated strings among the regions of one anchor.

    Equal strings lie equally far from their anchors, so the suffixes are sorted one distance at a time.
    """
    members.sort(key=lambda m: (m["document"] is not None, m["document"], m["key"], m["start"] + m["ahead"]))
    regions = [(number, m["content"], m["ahead"], m["ahead"] - m["starts"]) for number, m in enumerate(members)]
    ends = [-1] * len(members)
    spans: list[list[int]] = [[] for _ in members]
    for distance in range(max(r[2] for r in regions), min(r[3] for r in regions), -1):
        suffixes = [
            (content[ahead - distance : ahead - distance + length], number)
            for number, content, ahead, beyond in regions
            if beyond < distance <= ahead
        ]
        if len(suffixes) > 1:
            for number in repeated_suffixes(suffixes, keep_first):
                if ends[number] != distance + 1:
                    spans[number] += [distance, distance]
                spans[number][-1] = ends[number] = distance
    for m, own in zip(members, spans, strict=True):
        anchor = m["start"] + m["ahead"]
        for farthest, nearest in zip(own[::2], own[1::2], strict=True):
            yield m["key"], anchor - farthest, anchor - nearest + length


def _suffix_spans(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for at in range(0, len(batch), 1000) for row in batch.slice(at, 1000).to_pylist())
    for _, members in groupby(rows, itemgetter("anchor")):
        if found := list(_compared(list(members), length, keep_first)):
            arrays = [pa.array(values, pa.int64()) for values in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "first", "end"])


def _hash_spans(parts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The spans of repeated strings among `parts`, by a hash of every string."""

    def strings(content: bytes) -> tuple[list[int]]:
        starts = np.arange(len(content) - length + 1)
        return (Hashes(content)(starts, starts + length).view(np.int64).tolist(),)

    hashes = arrow.for_each(F.col("content"), strings, {"hashes": "array<bigint>"})
    place = F.struct("document", "key", (F.col("start") + F.col("at")).alias("start"))
    each = parts.withColumn("strings", hashes).select("document", "key", "start", F.posexplode("strings.hashes").alias("at", "hash"))
    each = each.select("hash", place.alias("place"))
    known = each.groupBy("hash").agg(F.min("place").alias("least"), F.count("*").alias("copies")).filter("copies > 1")
    repeated = each.join(known, "hash").filter(F.lit(not keep_first) | (F.col("place") > F.col("least")))
    return repeated.select("place.key", F.col("place.start").alias("first"), (F.col("place.start") + length).alias("end"))


def _spans(docs: DataFrame, key: str, document: str, text: str, length: int, keep_first: bool, crowded: int) -> DataFrame:
    """The spans (key, first, end) of bytes to remove; `key` is the column of `docs` that stands for the row."""
    found = arrow.for_each(arrow.utf8(docs, text), partial(regions, length=length), REGION)
    rows = F.inline(F.arrays_zip(*(F.col("found")[name].alias(name) for name in REGION)))
    # Without a first occurrence to keep, any order will do, and the ids needn't be moved.
    order = (docs[document] if keep_first else F.lit(None).cast("bigint")).alias("document")
    marks = _stored(docs.select(order, docs[key].alias("key"), found.alias("found")).select("document", "key", rows), "regions")

    marks = marks.withColumn("place", F.struct("document", "key", "start"))
    counts = marks.groupBy("anchor", "region").agg(F.count("*").alias("copies"), F.min("place").alias("least"))
    kinds = counts.groupBy("anchor").agg(F.count("*").alias("kinds"))
    shared = counts.join(kinds, "anchor").filter("copies > 1 OR kinds > 1")
    is_first = F.col("place").eqNullSafe(F.col("least"))
    marks = marks.join(shared, ["anchor", "region"]).select(
        "key", "start", "starts", "anchor", "ahead", "kinds",
        ((F.col("copies") > 1) & ~(F.lit(keep_first) & is_first)).alias("repeated"),
        ((F.col("kinds") > 1) & is_first).alias("compared"),
    )
    marks = _stored(marks.filter("repeated OR compared"), "shared-regions")

    again = not marks.filter("compared").groupBy("key", "start").count().filter("count > 1").isEmpty()

    def parts(which: Column) -> DataFrame:
        region = F.struct("anchor", "start", "starts", "ahead")
        wanted = marks.filter(F.col("compared") & which).groupBy("key").agg(F.collect_set(region).alias("wanted"), F.count("*").alias("marks"))
        wanted = wanted.withColumn("again", F.col("marks") > F.size("wanted"))
        content = docs[text].cast("binary")
        cut = F.transform("wanted", lambda w: w.withField("content", F.substring(content, w["start"] + 1, w["starts"] + length - 1)))
        joined = docs.join(wanted.hint("shuffle_hash"), docs[key] == wanted["key"])
        found = joined.select(docs[document].alias("document"), wanted["key"], "again", F.inline(cut))
        if again:
            # Rows equal in id and text share a key. One stands for all of them, or they'd pass for copies of each other.
            found = found.filter("NOT again").union(found.filter("again").distinct())
        return found.drop("again")

    whole = marks.filter("repeated").select("key", F.col("start").alias("first"), (F.col("start") + F.col("starts") + length - 1).alias("end"))
    few = parts(F.col("kinds") <= crowded).repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInArrow(partial(_suffix_spans, length=length, keep_first=keep_first), "key bigint, first bigint, end bigint")
    spans = whole.union(compared)
    if marks.filter(F.col("kinds") > crowded).isEmpty():
        return spans
    return spans.union(_hash_spans(parts(F.col("kinds") > crowded), length, keep_first))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, written to a new folder among the checkpoints, so that several steps can read them."""
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _without(row: dict, as_text: bool) -> tuple[int, int, int, bytes | str]:
    """The length of a text, the bytes and the runs of bytes that its spans remove, and what is left."""
    content, kept, end, runs = row["content"], [], 0, 0
    for span in sorted(row["spans"] or [], key=itemgetter("first")):
        if span["first"] > end or not runs:
            kept.append(content[end : span["first"]])
            runs += 1
        end = max(end, span["end"])
    kept.append(content[end:])
    left = "".join(part.decode("utf-8", "ignore") for part in kept) if as_text else b"".join(kept)
    return len(content), len(content) - sum(map(len, kept)), runs, left


def remove_repeats(
    docs: DataFrame,
    document: str = "doc_id",
    text: str = "text",
    repeats: str = "repeats",
    length: int = LENGTH,
    keep_first: bool = True,
    crowded: int = CROWDED,
    as_text: bool = False,
) -> DataFrame:
    """Every row of `docs` with a struct column `repeats`: n_bytes, n_removed, n_spans and the bytes `kept`.

    Removes every byte that lies in a string of `length` bytes of UTF-8 that also starts earlier: in a document
    with a smaller id, or before in the same one. With `keep_first` off, the first occurrence goes as well.
    Strings are judged on the input and never cross documents. As bytes are removed, `kept` may hold parts of a
    character; with `as_text` it is a string, and these parts go too. NULL texts are empty. Rows equal in id and
    text count as copies of each other; with `keep_first` all of them keep what no other row has earlier. A column
    of the name `repeats` is replaced.
    """
    docs = docs.drop(repeats)
    # The search and the last step join the same rows by the same key, so Spark can shuffle the texts once.
    key = free_name(docs, "repeats_key")
    known, own = free_name(docs, f"{key}_found"), free_name(docs, f"{key}_spans")
    docs = docs.withColumn(key, F.xxhash64(docs[document], docs[text]))
    spans = _spans(docs.select(document, text, key), key, document, text, length, keep_first, crowded)
    spans = spans.groupBy(F.col("key").alias(known)).agg(F.collect_set(F.struct("first", "end")).alias(own))
    joined = docs.join(spans.hint("shuffle_hash"), F.col(key) == F.col(known), "left")
    fields = {"n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "string" if as_text else "binary"}
    both = F.struct(arrow.utf8(joined, text).alias("content"), F.col(own).alias("spans"))
    return joined.withColumn(repeats, arrow.for_each(both, partial(_without, as_text=as_text), fields)).drop(key, known, own)
