"""Near duplicates by 64-bit fingerprints of word shingles.

Fingerprints that differ in a few bits are linked, and linked documents form a component. To find the links,
a fingerprint is embedded as the number of ones in each of its 32 two-bit segments: these counts differ by no
more, in Manhattan distance, than the fingerprints do in bits. The segments are dealt into blocks. A distance
of d leaves all but d blocks as they are, so near fingerprints share a cell of the grid that some choice of
blocks spans. Within a cell, the distance of the counts sorts out most pairs, and the bits decide.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caseload.llm import arrow
from caseload.llm.components import connected_components
from caseload.session import checkpoint_root

SHINGLE, SEED = 3, 42
DISTANCE = 2
HASHES_AT_ONCE = 1 << 16
#: Blocks of the grid over segment counts, beside one for each bit of distance; blocks of the grid over bits.
COARSE_BLOCKS, FINE_BLOCKS = 3, 16
#: A cell with more fingerprints than this is searched in the finer grid.
CROWDED = 256


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The bits that are set in over half the shingles' hashes, as a signed integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        octets = hashes[start : start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _segment_counts(bits: Column) -> Column:
    """The ones in each two-bit segment, written as 00, 01 or 11.

    Written so, the Manhattan distance of two embeddings is the number of bits in which they differ.
    """
    low = F.lit(0x5555555555555555)
    next_bit = F.shiftrightunsigned(bits, 1)
    some, both = bits.bitwiseOR(next_bit).bitwiseAND(low), bits.bitwiseAND(next_bit).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _cells(prints: DataFrame, value: Column, blocks: int, distance: int) -> DataFrame:
    """Every fingerprint once for each choice of `blocks - distance` blocks, with the cell it lies in."""
    edges = [2 * round(32 * k / blocks) for k in range(blocks + 1)]
    widths = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [_signed((1 << 64) - 1 - sum(left_out)) for left_out in combinations(widths, distance)]
    cell = F.explode(F.array(*map(F.lit, masks))).alias("mask")
    return prints.select("bits", cell).withColumn("cell", value.bitwiseAND(F.col("mask")))


def _near_pairs(cells: DataFrame, distance: int) -> DataFrame:
    """The pairs (left, right) of near fingerprints that share a cell."""

    def near(left: Column, right: Column) -> Column:
        counts_near = _distance(_segment_counts(left), _segment_counts(right)) <= distance
        return (left < right) & counts_near & (_distance(left, right) <= distance)

    shared = cells.groupBy("mask", "cell").agg(F.collect_set("bits").alias("all")).filter(F.size("all") > 1)
    one = shared.select(F.explode("all").alias("left"), "all")
    return one.select("left", F.explode(F.filter("all", lambda right: near(F.col("left"), right))).alias("right"))


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """The pairs (left, right) of distinct fingerprints in the column `bits` that differ in up to `distance` bits.

    A cell of the counts' grid may be crowded, as very many slightly different copies make it. Fingerprints in
    such cells are looked up in a finer grid over the bits themselves. There a cell leaves only four bits a
    block open, so no more than 16 ** distance different fingerprints can meet in it.
    """
    cells = _cells(prints, _segment_counts(F.col("bits")), distance + COARSE_BLOCKS, distance)
    sizes = cells.groupBy("mask", "cell").count().filter("count > 1")
    shared = cells.join(sizes, ["mask", "cell"])
    crowded = shared.filter(F.col("count") > CROWDED).select("bits").distinct()
    fine = _cells(crowded, F.col("bits"), FINE_BLOCKS, distance)
    roomy = shared.filter(F.col("count") <= CROWDED)
    return _near_pairs(roomy, distance).union(_near_pairs(fine, distance)).distinct()


def simhash_components(
    docs: DataFrame,
    document: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    distance: int = DISTANCE,
) -> DataFrame:
    """One row per row of `docs`: its id, its fingerprint `bits`, and the smallest id `component` it is linked to.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Texts of fewer words than a shingle
    are one shingle; NULL and empty texts have the fingerprint zero and are linked like any other. Repeated rows
    all stay. A NULL id keeps its row, and is a component's id only if the component has no other.
    """
    checkpoint_root(docs.sparkSession)
    bits = arrow.for_each(arrow.utf8(docs, text), lambda content: (fingerprint(content, shingle),), {"bits": "bigint"})
    prints = docs.select(docs[document], bits.alias("print")).select(document, "print.bits").checkpoint()
    firsts = prints.groupBy("bits").agg(F.min(document).alias("first"))
    roots = connected_components(near_fingerprints(firsts, distance), "left", "right").withColumnRenamed("node", "bits")
    rooted = firsts.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(smallest, "root").select("bits", "component"), "bits").select(document, "bits", "component")
