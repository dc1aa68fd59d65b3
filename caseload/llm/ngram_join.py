"""Links documents that share most of their word n-grams, by rare-first prefix filtering.

All documents sort their n-grams the same way, from those that few documents hold to those that many do. Two sets
as similar as asked must then share one of their rarest n-grams, their prefixes. So only documents that meet there
are compared, and only if their sizes, their places in the order and parity bits of all their n-grams leave it
possible. What remains is verified by counting the n-grams in common, once for each pair.

How many documents hold an n-gram is counted over the whole corpus. The corpus has nearly as many different n-grams
as words, so they are exchanged in bulk: documents are dealt into chunks, a chunk sends each of its n-grams once to
the bucket of its hash, and gets the corpus's count back.

Equal sets are one from then on. Where many documents meet, each is first compared with the one that has most
copies. Only documents that this leaves in different components are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from caseload.llm import arrow
from caseload.llm.components import connected_components
from caseload.session import scratch_dir

WIDTH, PERCENT = 3, 90
CHUNK_BYTES = 8 << 20
#: Chunks that send their n-grams to one bucket, for each bucket there is.
CHUNKS_A_BUCKET = 2
#: N-grams are counted by so many bits of their hashes. Where two share them, both only seem to be more frequent.
COUNTED_BITS = 48
#: Parity bits of a set, in words of 64.
PARITY_WORDS = 4
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def ngram_sets(texts: Iterable[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's different n-grams, one text after the other, and their number in each text.

    A text of fewer words than `width`, but not none, has its whole sequence as one n-gram.
    """
    tokens, counts, behind = [np.zeros(0, np.uint64)], [], np.zeros(width - 1, np.uint64)
    for text in texts:
        words = text.lower().split()
        counts.append(len(words))
        tokens += np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words)), behind
    token, counts = np.concatenate(tokens), np.array(counts, np.int64)
    ngrams = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first = np.cumsum(counts + width - 1) - (counts + width - 1)
    owner = np.repeat(np.arange(len(counts)), ngrams)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(ngrams) - ngrams - first, ngrams)
    hashes = np.zeros(len(owner), np.uint64)
    for ahead in range(width):
        hashes = _mixed(hashes * ODD + token[place + ahead])
    ends = np.cumsum(ngrams)
    for low, high in zip((ends - ngrams).tolist(), ends.tolist(), strict=True):
        hashes[low:high].sort()
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))


def _texts(table: pa.Table) -> Iterable[bytes]:
    return (text for part in table["content"].chunks for text in arrow.values(part))


def _counted(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - COUNTED_BITS)


REQUEST = "bucket bigint, chunk bigint, hashes binary, counts binary"
REPLY = "chunk bigint, bucket bigint, counts binary"


def _ask(table: pa.Table, width: int, buckets: int) -> pa.Table:
    """The n-grams of a chunk, for each bucket, and how many of its documents hold them."""
    chunk = table["chunk"][0].as_py()
    hashes, counts = np.unique(_counted(ngram_sets(_texts(table), width)[0]), return_counts=True)
    borders = np.array([bucket * (1 << COUNTED_BITS) // buckets for bucket in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(hashes, borders), len(hashes)]
    rows = [
        (bucket, chunk, arrow.planes(np.diff(hashes[low:high], prepend=np.uint64(0))), arrow.planes(counts[low:high].astype("<u8")))
        for bucket, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
        if low < high
    ]
    return pa.Table.from_arrays(
        [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
        ["bucket", "chunk", "hashes", "counts"],
    )


def _count(table: pa.Table) -> pa.Table:
    """How many documents of the corpus hold the n-grams that each chunk asked for."""
    asked = [np.cumsum(arrow.from_planes(row, "<u8"), dtype=np.uint64) for row in table["hashes"].to_pylist()]
    different, number = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.zeros(len(different), "<u8")
    np.add.at(counts, number, np.concatenate([arrow.from_planes(row, "<u8") for row in table["counts"].to_pylist()]))
    parts = np.split(counts[number], np.cumsum([len(hashes) for hashes in asked])[:-1])
    replies = pa.array(map(arrow.planes, parts), pa.binary())
    return pa.Table.from_arrays([table["chunk"].combine_chunks(), table["bucket"].combine_chunks(), replies], ["chunk", "bucket", "counts"])


PROFILE = "n bigint, same binary, parity array<bigint>, prefix array<bigint>, places array<bigint>, ngrams array<bigint>"


def _profile(texts: pa.Table, replies: pa.Table, width: int, percent: int) -> pa.Table:
    """For each document what the join needs to know; the n-grams themselves only if its prefix may meet another."""
    hashes, sizes = ngram_sets(_texts(texts), width)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sums = []
    for seed in (1, 2):
        total = np.append(np.uint64(0), np.cumsum(_mixed(hashes + np.uint64(seed)), dtype=np.uint64))
        sums.append(total[ends] - total[ends - sizes])
    same = np.stack(sums, axis=1).tobytes()
    parity = []
    bit, word = np.uint64(1) << (hashes & np.uint64(63)), (hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    for number in range(PARITY_WORDS):
        bits = np.append(np.uint64(0), np.bitwise_xor.accumulate(np.where(word == number, bit, np.uint64(0))))
        parity.append(bits[ends] ^ bits[ends - sizes])

    parts = sorted(replies.to_pylist(), key=lambda row: row["bucket"])
    counts = np.concatenate([np.zeros(0, "<u8"), *(arrow.from_planes(row["counts"], "<u8") for row in parts)])
    held = counts[np.searchsorted(np.unique(_counted(hashes), return_counts=True)[0], _counted(hashes))]
    # An n-gram that no other document holds can't be shared. Most documents' prefixes have no others.
    length = sizes + (-percent * sizes) // 100 + 1
    alone = np.bincount(owner[held == 1], minlength=len(sizes))
    wanted = np.repeat((alone < length) & (sizes > 0), sizes)
    hashes, held, owner = hashes[wanted], held[wanted], owner[wanted]
    kept = np.bincount(owner, minlength=len(sizes))
    order = np.lexsort((hashes, held, owner))
    place = np.arange(len(order)) - np.repeat(np.cumsum(kept) - kept, kept)
    met = (place < length[owner]) & (held[order] > 1)
    meets = np.bincount(owner[met], minlength=len(sizes))

    def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values.view(np.int64)))

    columns = {
        "document": texts["document"].combine_chunks(),
        "n": pa.array(sizes),
        "same": pa.array([same[at : at + 16] for at in range(0, len(same), 16)], pa.binary()),
        "parity": lists(np.stack(parity, axis=1).reshape(-1), np.full(len(sizes), PARITY_WORDS)),
        "prefix": lists(hashes[order][met], meets),
        "places": lists(place[met], meets),
        "ngrams": lists(hashes, kept),
    }
    return pa.table(columns)


def profiles(docs: DataFrame, document: str, text: str, width: int, percent: int) -> DataFrame:
    """What `_profile` finds for every row of `docs`, written to a new folder among the checkpoints."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    buckets = -(-chunks // CHUNKS_A_BUCKET)
    chunk = F.pmod(F.xxhash64(document, text), F.lit(chunks)).alias("chunk")
    texts = docs.select(chunk, docs[document].alias("document"), arrow.utf8(docs, text).alias("content"))
    kind = docs.schema[document].dataType
    arrow_kind = to_arrow_type(kind)

    def ask(table: pa.Table) -> pa.Table:
        return _ask(table, width, buckets)

    def profile(texts: pa.Table, replies: pa.Table) -> pa.Table:
        found = _profile(texts, replies, width, percent)
        return found.set_column(0, "document", found["document"].cast(arrow_kind))

    replies = texts.groupBy("chunk").applyInArrow(ask, REQUEST).groupBy("bucket").applyInArrow(_count, REPLY)
    found = texts.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(profile, f"document {kind.simpleString()}, {PROFILE}")
    return _stored(found, "ngram-profiles")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def may_link(left: Column, right: Column, percent: int) -> Column:
    """Whether two sets that meet at an n-gram of their prefixes may be similar enough.

    Compares their sizes, then how many n-grams they can share before and behind the one they meet at, then how many
    they can't share by their parity bits: each n-gram that only one set holds turns one bit.
    """
    together = left["n"] + right["n"]
    needed = F.ceil(percent * together / (100 + percent))
    long_enough = 100 * F.least(left["n"], right["n"]) >= percent * F.greatest(left["n"], right["n"])
    before, behind = F.least(left["place"], right["place"]), F.least(left["n"] - left["place"], right["n"] - right["place"])
    turned = sum(F.bit_count(left["parity"][k].bitwiseXOR(right["parity"][k])) for k in range(PARITY_WORDS))
    return long_enough & (before + behind >= needed) & (turned <= together - 2 * needed)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (left, right) whose sets have enough n-grams in common."""
    found = pairs.distinct()
    for side in ("left", "right"):
        found = found.join(sets.select(F.col("same").alias(side), F.col("ngrams").alias(f"{side}_ngrams")), side)
    shared = F.size(F.array_intersect("left_ngrams", "right_ngrams"))
    together = F.size("left_ngrams") + F.size("right_ngrams")
    return found.filter(100 * shared >= percent * (together - shared)).select("left", "right")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """For each of the different sets with a link to another one: `same`, and the `root` of its component."""
    posting = F.explode(F.arrays_zip("prefix", "places")).alias("at")
    postings = sets.select("same", "n", "parity", "copies", posting)
    side = F.struct("same", "n", "parity", F.col("at.places").alias("place"))
    postings = postings.select(F.col("at.prefix").alias("ngram"), side.alias("set"), "copies")

    # Most copied first: slightly changed copies are linked to their original rather than to each other.
    middle = postings.groupBy("ngram").agg(F.max_by("set", F.struct("copies", "set.same")).alias("middle"), F.count("*").alias("sets"))
    met = postings.join(middle.filter("sets > 1"), "ngram").filter(F.col("set.same") != F.col("middle.same"))
    met = met.filter(may_link(F.col("set"), F.col("middle"), percent))
    ends = F.least("set.same", "middle.same").alias("left"), F.greatest("set.same", "middle.same").alias("right")
    links = _stored(_verified(met.select(*ends), sets, percent), "ngram-links")
    roots = connected_components(links, "left", "right")

    rooted = postings.join(roots, F.col("set.same") == F.col("node"), "left")
    rooted = rooted.select("ngram", "set", F.coalesce("root", "set.same").alias("root"))
    several = rooted.groupBy("ngram").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least != most")
    rooted = _stored(rooted.join(several.select("ngram"), "ngram", "left_semi"), "ngram-postings")
    left, right = (rooted.select("ngram", F.col("set").alias(side), F.col("root").alias(f"{side}_root")) for side in ("left", "right"))
    apart = (F.col("left.same") < F.col("right.same")) & (F.col("left_root") != F.col("right_root"))
    met = left.join(right, "ngram").filter(apart & may_link(F.col("left"), F.col("right"), percent))
    more = _verified(met.select(F.col("left.same").alias("left"), F.col("right.same").alias("right")), sets, percent)
    return connected_components(links.union(more), "left", "right").withColumnRenamed("node", "same")


def link_similar(
    docs: DataFrame, document: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """One row per row of `docs`: its id, n_shingles, the number of its different n-grams, and component_id.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two documents are linked if they share
    at least `percent` in a hundred of the n-grams that either has. `component_id` is the smallest id that links
    lead to, the document's own included. Documents without words, NULL texts among them, are linked with nothing.
    Repeated rows all stay. A NULL id keeps its row, and is a component's id only if the component has no other.
    """
    found = profiles(docs, document, text, width, percent)
    kinds = F.first(F.struct("n", "parity", "prefix", "places", "ngrams")).alias("set")
    sets = found.filter("n > 0").groupBy("same").agg(F.count("*").alias("copies"), F.min("document").alias("first"), kinds)
    sets = _stored(sets.select("same", "copies", "first", "set.*"), "ngram-sets")
    roots = similar_sets(sets.filter(F.size("prefix") > 0), percent)
    rooted = sets.select("same", "first").join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = rooted.join(smallest, "root").select("same", "component_id")
    joined = found.select("document", "n", "same").join(known, "same", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("document"))
    return joined.select(F.col("document").alias(document), F.col("n").alias("n_shingles"), component.alias("component_id"))
