"""Finds test passages of benchmarks inside documents, with Wu and Manber's multi-pattern search.

A test item is cut into windows of ten words. The search looks at a document's text through a frame as
long as the shortest window and asks a table how far it may jump, judging by the frame's last few bytes.
Only where the answer is zero do the windows with these bytes get compared with the text. The test items
are cut into blocks of a bounded size, and each further block is one more pass over the documents, so the tables
that a task holds stay small however many items there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrow
from caseload.llm.columns import free_name
from caseload.session import scratch_dir

WINDOW = 10
#: Items of so many bytes are searched for in one pass; their tables take less than a hundred times as much.
BLOCK_BYTES = 2 << 20
SUFFIX = 8
#: Shifts are kept by this many bits of a hash, as a byte each. Where two share them, the smaller shift holds.
SHIFT_BITS, MOST = 20, 255

_WORD = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
#: Turns every byte that no word has into a space, and A-Z into lower case.
TO_WORDS = bytes(c if c in _WORD else 0x20 for c in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """The words of a text: runs of digits, letters and all that is not ASCII, with A-Z in lower case."""
    return text.translate(TO_WORDS).split()


def _joined(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


class ShiftSearch:
    """Wu and Manber's tables for patterns of at least `frame` bytes."""

    def __init__(self, patterns: list[bytes]):
        self.frame = min(map(len, patterns))
        self.suffix = min(SUFFIX, self.frame)
        self.jump = min(self.frame - self.suffix + 1, MOST)
        self.shifts = bytearray([self.jump]) * (1 << SHIFT_BITS)
        self.mask = len(self.shifts) - 1
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.suffix, self.frame + 1):
                block, shift = hash(pattern[end - self.suffix : end]) & self.mask, self.frame - end
                if shift < self.shifts[block]:
                    self.shifts[block] = shift
            self.buckets[pattern[self.frame - self.suffix : self.frame]].append(pattern)

    def __call__(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """The start and the pattern of every occurrence, in order of the starts."""
        shifts, mask, suffix, frame = self.shifts, self.mask, self.suffix, self.frame
        end, length = frame, len(text)
        while end <= length:
            block = text[end - suffix : end]
            if step := shifts[hash(block) & mask]:
                end += step
                continue
            for pattern in self.buckets.get(block, ()):
                if text.startswith(pattern, end - frame):
                    yield end - frame, pattern
            end += 1


class TestItems:
    """A block of benchmark items; tasks get the items and build the search tables themselves."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items, self.window = items, window

    @cached_property
    def windows(self) -> dict[bytes, tuple[str, ...]]:
        found: dict[bytes, tuple[str, ...]] = {}
        for name, text in self.items:
            words = words_of(text)
            for start in range(max(len(words) - self.window, 0) + 1 if words else 0):
                pattern = _joined(words[start : start + self.window])
                if name not in (known := found.get(pattern, ())):
                    found[pattern] = (*known, name)
        return found

    @cached_property
    def searches(self) -> list[ShiftSearch]:
        # Short patterns allow short jumps only, so patterns of different lengths get tables of their own.
        by_length = defaultdict(list)
        for pattern in self.windows:
            by_length[min(len(pattern).bit_length(), 6)].append(pattern)
        return [ShiftSearch(patterns) for patterns in by_length.values()]

    def __call__(self, text: bytes) -> tuple[int, list[int], list[int], list[str]]:
        """The number of words, the first and the last word of every occurrence, and the items found."""
        words = words_of(text)
        joined = _joined(words)
        starts, ends, items = [], [], set()
        for search in self.searches:
            word = at = 0
            for start, pattern in search(joined):
                word, at = word + joined.count(b" ", at, start), start
                starts.append(word)
                ends.append(word + pattern.count(b" ") - 2)
                items.update(self.windows[pattern])
        return len(words), starts, ends, sorted(items)


def item_blocks(benchmark: DataFrame, item: str, text: str, window: int, size: int) -> Iterator[TestItems]:
    """The benchmark's items in blocks of about `size` bytes; there is always one, if an empty one."""
    block, filled = [], 0
    rows = benchmark.select(F.coalesce(benchmark[item].cast("string"), F.lit("")), arrow.utf8(benchmark, text))
    for name, content in rows.toLocalIterator():
        if filled > size:
            yield TestItems(block, window)
            block, filled = [], 0
        block.append((name, bytes(content)))
        filled += len(content)
    yield TestItems(block, window)


def _covered(spans: Column) -> Column:
    """How many words the spans of (first, last) cover together."""
    count = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["last"] - F.greatest(done["end"], span["first"] - 1), F.lit(0))).alias("n"),
            F.greatest(done["end"], span["last"]).alias("end"),
        ),
    )
    return count["n"]


def find_test_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    overlap: str = "overlap",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every row of `docs` with a struct column `overlap`: n_words, n_hit and items.

    `n_hit` counts the words inside any occurrence of a window of `window` words of a test item; an item of
    fewer words is one window, and one without words never occurs. `items` are the names of the items found,
    as sorted text. NULL texts have no words, a NULL item name is empty text, repeated items count once, and
    repeated documents all stay. A column of the name `overlap` is replaced.
    """
    docs, content = docs.drop(overlap), arrow.utf8(docs, text)
    name = free_name(docs, f"{overlap}_found")
    fields = {"n_words": "bigint", "starts": "array<bigint>", "ends": "array<bigint>", "items": "array<string>"}
    blocks = item_blocks(benchmark, item, item_text, window, block_bytes)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        found = docs.withColumn(name, arrow.for_each(content, block, fields))
    else:
        # One pass for each block, whose hits are stored by the text's digest; then they are brought together.
        folder, digest = scratch_dir(docs.sparkSession, "test-items"), F.md5(content)
        for each in chain([block, following], blocks):
            hits = docs.select(digest.alias("digest"), arrow.for_each(content, each, fields).alias("hits"))
            hits.filter(F.size("hits.starts") > 0).write.mode("append").parquet(folder)
        key, known = free_name(docs, f"{overlap}_digest"), free_name(docs, f"{overlap}_hits")
        hits = docs.sparkSession.read.parquet(folder).groupBy(F.col("digest").alias(key)).agg(F.collect_set("hits").alias(known))
        words = arrow.for_each(content, TestItems([], window), fields)["n_words"]
        lists = (F.flatten(F.coalesce(F.col(known)[field], F.array())).alias(field) for field in ("starts", "ends", "items"))
        found = docs.withColumn(name, words).join(hits, digest == F.col(key), "left")
        found = found.withColumn(name, F.struct(F.col(name).alias("n_words"), *lists)).drop(key, known)
    found_spans = F.arrays_zip(F.col(name)["starts"].alias("first"), F.col(name)["ends"].alias("last"))
    return found.withColumn(
        overlap,
        F.struct(
            F.col(name)["n_words"].alias("n_words"),
            _covered(found_spans).alias("n_hit"),
            F.array_sort(F.array_distinct(F.col(name)["items"])).alias("items"),
        ),
    ).drop(name)
