"""Named jobs over the tables of a folder: `documents`, `pages`, `benchmark` and `conversations`.

Each job is a function of the session and the folder. It runs one operator over the whole table and
returns a row per document, page or conversation, with digests in place of long texts.
"""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import (
    arrow,
    bpe,
    decontamination,
    language_model,
    license_scan,
    ngram_join,
    periodic_runs,
    quality_rules,
    repeats,
    resampling,
    sharding,
    simhash,
    url_filter,
)
from caseload.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of every document, and whether the base and the strict policy keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = F.col("ledger")
    base_failed = quality_rules.failures(ledger, quality_rules.BASE) != 0
    strict_failed = quality_rules.failures(ledger, quality_rules.POLICIES["strict"]) != 0
    return quality_rules.rule_ledger(docs).select(
        "doc_id",
        *(ledger[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed.alias("base_failed"),
        (~base_failed & ~strict_failed).alias("kept"),
        ledger["failed"].alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten words that benchmark items hold too."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    overlap = F.col("overlap")
    return decontamination.find_test_items(docs, _table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        overlap["n_hit"].alias("n_hit"),
        F.size(overlap["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
        (overlap["n_hit"] > 0).alias("contaminated"),
    )


def word_piece_config(folder: str | None = None) -> str:
    """The word-piece tokenizer's JSON text, from a folder or else from the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, with digests of their ids and of the text decoded from them."""
    config = word_piece_config()

    def digests(content: bytes) -> tuple[int, str, str]:
        tokenizer = bpe.word_tokenizer(config)
        packed = bpe.little_endian(tokenizer.encode(content.decode()))
        decoded = tokenizer.decode(bpe.unpacked(packed)).encode()
        return len(packed) // 4, sha256(packed).hexdigest(), sha256(decoded).hexdigest()

    docs = _table(spark, tables_dir, "documents")
    fields = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    return docs.select("doc_id", arrow.for_each(arrow.utf8(docs, "text"), digests, fields).alias("d")).select("doc_id", "d.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among the documents it is linked to."""
    return simhash.simhash_components(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that start more than once in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("repeats")
    return repeats.remove_repeats(docs, keep_first=False).select(
        "doc_id",
        *(found[name].alias(name) for name in ("n_bytes", "n_removed", "n_spans")),
        F.sha2(found["kept"], 256).alias("kept_sha256"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them, chosen by a hash of the id."""
    docs = _table(spark, tables_dir, "documents")
    return language_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its slot there; row counts are equal, and equal texts stay together."""
    shards = sharding.balanced_shards(_table(spark, tables_dir, "documents"))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


PAGE_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page is allowed or blocked, by the longest rule that fits its url or by its host's links."""
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), PAGE_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families that every document announces, and those that only the classifier finds there."""
    return license_scan.find_licenses(_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document's words resemble the benchmark's, and the twentieth drawn by it, in order."""
    docs, benchmark = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resampling.draw_like_target(docs, benchmark)


def run_digests(docs: DataFrame) -> DataFrame:
    """The passages of every document that say the same words at least four times in a row, and a digest of the rest.

    The strongest one is described by its first word's number, its length, its period, and how often it says that, in
    thousandths.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text")).withColumn("at", F.col("runs.strongest").cast("int"))
    start, length, period = (F.get(F.col("runs")[name], F.col("at")) for name in ("starts", "lengths", "periods"))
    line = F.transform(
        F.arrays_zip(*(F.col("runs")[name].alias(name) for name in ("starts", "lengths", "periods"))),
        lambda run: F.concat(F.concat_ws(",", run["starts"], run["lengths"], run["periods"]), F.lit("\n")),
    )
    return found.select(
        "doc_id",
        F.size("runs.starts").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * runs.lengths[at] DIV runs.periods[at]").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("runs.collapsed"), 256).alias("collapsed_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest id that every document is linked to by nine tenths of their three-word shingles."""
    return ngram_join.link_similar(_table(spark, tables_dir, "documents"))
