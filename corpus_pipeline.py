"""Turns a table of documents into token ids for training, in five stages.

    python corpus_pipeline.py TABLES_FOLDER

Each stage takes what the one before it kept: documents of poor quality go, one of each group of near duplicates
stays, passages that an earlier document holds are cut out, documents with passages of benchmark items go, and
the rest is encoded. A stage is a function of the session, the documents and the tables' folder, which holds the
benchmark. Its result is written as Parquet and read again for the next one, so a stage that fails can be run
again by itself.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import bpe, decontamination, quality_rules, repeats, simhash
from caseload.llm.columns import free_name
from caseload.llm.queries import word_piece_config
from caseload.session import scratch_dir
from caseload.sources.tables import table_path

#: Nearly every passage of more than fifty words has at least so many bytes.
PASSAGE_BYTES = 250


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that no quality rule rejects. NULL and empty texts go, as they have too few words."""
    ledger = free_name(docs, "quality_ledger")
    failed = quality_rules.failures(F.col(ledger), quality_rules.POLICIES["strict"])
    return quality_rules.rule_ledger(docs, ledger=ledger).filter(failed == 0).drop(ledger)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; all others are in a group alone.

    Different texts may share an id: then a hash of the text decides. Of rows equal in id and text one stays. A
    document without an id stays only if its group has none with one.
    """
    key = free_name(docs, "document_key")
    identity = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], F.xxhash64(docs["text"]).alias("hash"))
    docs = docs.withColumn(key, identity)
    is_copy = F.max(F.col(key) != F.col("component")).alias("is_copy")
    known = simhash.simhash_components(docs, document=key).groupBy(key).agg(is_copy, F.count("*").alias("rows"))
    # Written as a table, its size is known when the joins are planned, and the texts stay where they are if it's small.
    folder = scratch_dir(spark, "copies")
    known.filter("is_copy OR rows > 1").write.parquet(folder)
    known = spark.read.parquet(folder)
    kept = docs.join(known, key, "left_anti")
    repeated = known.filter("NOT is_copy")
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.drop(key)


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages of PASSAGE_BYTES that stand earlier; `n_chars` follows the text.

    A cut may leave part of a character, which goes too. Texts without such a passage stay as they are, also NULL.
    """
    repeated = free_name(docs, "repeated")
    found = repeats.remove_repeats(docs, repeats=repeated, length=PASSAGE_BYTES, as_text=True)
    text = F.when(F.col(repeated)["n_removed"] > 0, F.col(repeated)["kept"]).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).drop(repeated)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    overlap = free_name(docs, "benchmark_overlap")
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.find_test_items(docs, benchmark, overlap=overlap)
    return found.filter(F.col(overlap)["n_hit"] == 0).drop(overlap)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, packed as unsigned 32-bit little-endian integers; a NULL text has none."""
    encoded = bpe.encode_texts(docs, word_piece_config(), ids="token_ids")
    return encoded.select("doc_id", "token_ids.n_tokens", F.col("token_ids.packed").alias("token_ids"))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmark decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table of documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        folder = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
