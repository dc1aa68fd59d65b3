"""Deals documents into shards of equal row counts that keep equal texts together, by label propagation.

Large groups of equal texts are placed first, as wholes wherever a shard has room for them. All other documents start
in balanced shards. In each round a group of equal texts looks where most of its members are,
and the others want to go there. Between shards with equally many a hash decides, anew in each round, so that
wishes run both ways. A move is always an exchange: with a document that wants to go the opposite way, with one
that has no equals and doesn't mind, or in a ring of several shards. So quotas between two shards follow from how
many want to move and how many don't mind, and the shards' sizes never change. Only these counts, at most one for
each pair of shards, pass through the driver.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm import arrow
from caseload.session import checkpoint_root

SHARDS = 24
#: Groups of more than this part of a shard are large; there are at most so many for each shard.
LARGE = 50
#: Rounds end when so many in a row have left no fewer documents apart from their equals.
PATIENCE = 3
#: Rows that are numbered in one task.
ROWS_A_TASK = 50_000


def numbered(df: DataFrame, within: list[str], order: str, tie: str, rows: int) -> DataFrame:
    """Adds `number`, which counts from 0 without gaps among the rows that agree in `within`.

    Follows the hash in `order`, whose range is cut into parts of up to about ROWS_A_TASK rows. Each part is
    numbered on its own, behind the total of the parts before it.
    """
    bits = (rows // ROWS_A_TASK).bit_length()
    df = df.withColumn("part", F.shiftright(order, 64 - bits) if bits else F.lit(0).cast("bigint"))
    before = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*within, "part").count()
    offsets = parts.select(*within, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(*within, "part").orderBy(order, tie)) - 1
    return df.join(offsets, [*within, "part"]).withColumn("number", F.col("offset") + place).drop("part", "offset")


def exchange_quotas(moves: Counter, free: Counter) -> tuple[dict, dict]:
    """How many documents may move from one shard to another, and how many free ones go the opposite way.

    `moves` counts who wants to go from a to b, `free` the documents without equals in each shard.
    """
    allowed, returned, left = {}, {}, Counter(free)
    for (a, b), count in sorted(moves.items()):
        back = moves[b, a]
        extra = min(max(count - back, 0), left[b])
        left[b] -= extra
        allowed[a, b], returned[b, a] = min(count, back + extra), extra
    waiting = Counter({pair: count - allowed[pair] for pair, count in moves.items() if count > allowed[pair]})
    for a, b in sorted(waiting):
        while waiting[a, b] and (way := _way_back(waiting, left, a, b)):
            ring, end = [(a, b), *pairwise(way)], way[-1]
            count = min(waiting[pair] for pair in ring)
            if end != a:
                count = min(count, left[end])
                left[end] -= count
                returned[end, a] = returned.get((end, a), 0) + count
            for pair in ring:
                waiting[pair] -= count
                allowed[pair] += count
    return allowed, returned


def _way_back(waiting: Counter, left: Counter, a: int, b: int) -> list[int] | None:
    """The shortest way from b along waiting moves to a, or to a shard with a free document, which can go to a."""
    ways, seen = [[b]], {b}
    for way in ways:
        if way[-1] == a or left[way[-1]]:
            return way
        following = sorted(y for (x, y), count in waiting.items() if x == way[-1] and count and y not in seen)
        seen.update(following)
        ways += [[*way, y] for y in following]
    return None


def _shards_after(state: DataFrame, moves: dict, returned: dict, rows: int) -> DataFrame:
    """Applies the quotas: the first documents of each kind move, the others stay."""
    spark = state.sparkSession
    quotas = spark.createDataFrame([(*pair, count) for pair, count in moves.items()], "shard int, wish int, quota bigint")
    ranges, ends = [], Counter()
    for (a, b), count in sorted(returned.items()):
        ranges.append((a, b, ends[a], ends[a] + count))
        ends[a] += count
    openings = spark.createDataFrame(ranges, "shard int, opening int, low bigint, high bigint")
    counted = numbered(state, ["shard", "wish", "linked"], "hash", "document", rows)
    in_range = (counted["shard"] == openings["shard"]) & ~counted["linked"] & counted["number"].between(F.col("low"), F.col("high") - 1)
    placed = counted.join(F.broadcast(openings), in_range, "left").drop(openings["shard"])
    placed = placed.join(F.broadcast(quotas), ["shard", "wish"], "left")
    shard = F.when(F.col("number") < F.col("quota"), F.col("wish")).otherwise(F.coalesce("opening", "shard"))
    return placed.select(*(shard.alias(name) if name == "shard" else name for name in STATE))


STATE = ["document", "size", "crc", "hash", "block", "linked", "shard"]


def placed_groups(groups: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Where the members of large groups (size, group) go, as (group, first, end, shard); takes their rows out of `room`.

    The largest come first, each into the shard that it fills best. Only what fits nowhere is cut.
    """
    places = []
    for size, group in sorted(groups, reverse=True):
        first = 0
        while first < size:
            fitting = [(free, shard) for shard, free in enumerate(room) if free >= size - first]
            free, shard = min(fitting) if fitting else max((free, shard) for shard, free in enumerate(room))
            end = min(size, first + free)
            places.append((group, first, end, shard))
            room[shard] -= end - first
            first = end
    return places


def balanced_shards(docs: DataFrame, document: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per row of `docs`: its id, size, text_crc32, shard, and slot, its number within the shard.

    The shards' row counts differ by one at most, slots have no gaps, and equal texts share a shard as far as that
    allows: large groups are cut only where no shard has room for them. `size` is the text's UTF-8 length plus eight.
    NULL and empty texts are equal. Repeated rows all get a slot.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    content = arrow.utf8(docs, text)
    size, crc = F.octet_length(content).cast("bigint"), F.crc32(content)
    facts = docs.select(
        docs[document].alias("document"), (size + 8).alias("size"), crc.alias("crc"), F.xxhash64(content, size, crc).alias("same")
    ).withColumn("hash", F.xxhash64("document", "crc")).checkpoint()
    rows = facts.count()
    copies = facts.groupBy("same").count().filter("count > 1").checkpoint()
    large = copies.filter(F.col("count") * (LARGE * shards) > rows)
    room = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    places = placed_groups([(row["count"], row["same"]) for row in large.collect()], room)
    places = spark.createDataFrame(places, "same bigint, first bigint, end bigint, shard int")
    members = numbered(facts.join(F.broadcast(large.select("same")), "same", "left_semi"), ["same"], "hash", "document", rows)
    fits = (members["same"] == places["same"]) & members["number"].between(F.col("first"), F.col("end") - 1)
    settled = members.join(F.broadcast(places), fits).select("document", "size", "crc", "hash", "shard")

    others = facts.join(F.broadcast(large.select("same")), "same", "left_anti")
    linked = F.col("count").isNotNull()
    # Documents without equals need no block; a hash of their own spreads them out.
    block = F.when(linked, F.col("same")).otherwise(F.xxhash64("document"))
    state = others.join(copies, "same", "left").select("document", "size", "crc", "hash", block.alias("block"), linked.alias("linked"))
    state = numbered(state, [], "hash", "document", rows)
    ends = F.array(*(F.lit(end).cast("bigint") for end in accumulate(room)))
    shard = F.size(F.filter(ends, lambda end: end <= F.col("number"))).alias("shard")
    state = state.withColumn("hash", F.xxhash64("block")).select(*STATE[:-1], shard).checkpoint()

    number, fewest, patience = 0, None, PATIENCE
    while patience:
        members = state.filter("linked").groupBy("block", "shard").count()
        tie = F.xxhash64("block", "shard", F.lit(number))
        wishes = members.groupBy("block").agg(F.max_by("shard", F.struct("count", tie)).alias("wish"))
        wishing = state.join(wishes, "block", "left").withColumn("wish", F.coalesce(F.when(F.col("linked"), F.col("wish")), "shard"))
        wishing = wishing.checkpoint()
        found = wishing.groupBy("shard", "wish", "linked").count().collect()
        moves = Counter({(r["shard"], r["wish"]): r["count"] for r in found if r["shard"] != r["wish"]})
        if not moves:
            break
        number, patience = number + 1, PATIENCE if fewest is None or moves.total() < fewest else patience - 1
        fewest = min(moves.total(), fewest or moves.total())
        allowed, returned = exchange_quotas(moves, Counter({r["shard"]: r["count"] for r in found if not r["linked"]}))
        if any(allowed.values()):
            state = _shards_after(wishing, allowed, returned, rows).checkpoint()

    state = state.select("document", "size", "crc", "hash", "shard").union(settled)
    slotted = numbered(state, ["shard"], "hash", "document", rows)
    return slotted.select(
        F.col("document").alias(document), "size", F.col("crc").alias("text_crc32"), "shard", F.col("number").alias("slot")
    )
