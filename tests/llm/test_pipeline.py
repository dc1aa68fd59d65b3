"""The pipeline's stages on odd rows, and the whole pipeline on given documents."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "the of stone river went under moon old house green field small boat never stood again by light".split()
# Columns named like the stages' own helper columns must pass unchanged.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality_ledger string, repeated string, document_key string"


def prose(seed: int, words: int = 120) -> str:
    """Made up for the test: words in random order."""
    pick = random.Random(seed)
    return " ".join(word + str(pick.randrange(50)) for word in pick.choices(WORDS, k=words))


def documents(spark, texts):
    rows = [(number, text, "en", None, None if text is None else len(text), "a", "b", "c") for number, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def kept(found):
    assert found.columns == [column.split()[0] for column in SCHEMA.split(", ")]
    assert all((r.quality_ledger, r.repeated, r.document_key) == ("a", "b", "c") for r in found.collect())
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q", prose(9, 12)), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_good_quality(spark, tables_dir):
    docs = documents(spark, [(1, prose(1)), (1, prose(1)), (None, prose(2, 20_000)), (3, None), (4, ""), (5, "too short"), (6, "buy now! " * 50)])
    assert kept(corpus_pipeline.good_quality(spark, docs, tables_dir)) == [(1, prose(1))] * 2 + [(None, prose(2, 20_000))]


def test_one_of_each_group(spark, tables_dir):
    docs = documents(spark, [
        (5, prose(1)), (2, prose(1).upper()), (None, prose(1)),
        (7, prose(2)), (7, prose(2)),
        (8, prose(3)), (8, prose(4)),
        (None, prose(5)), (None, prose(6)),
        (9, None), (10, ""),
    ])
    expected = [(2, prose(1).upper()), (7, prose(2)), (8, prose(3)), (8, prose(4)), (9, None), (None, prose(5)), (None, prose(6))]
    assert kept(corpus_pipeline.one_of_each_group(spark, docs, tables_dir)) == sorted(expected, key=repr)


def test_new_passages(spark, tables_dir):
    # The shared passage starts and ends inside the two bytes of a letter, and what is left holds a replacement mark.
    docs = documents(spark, [(1, "é" + prose(1) + "é"), (2, "a � ĩ" + prose(1) + "è b"), (3, None), (4, ""), (5, "�")])
    found = corpus_pipeline.new_passages(spark, docs, tables_dir)
    assert kept(found) == sorted([(1, "é" + prose(1) + "é"), (2, "a �  b"), (3, None), (4, ""), (5, "�")], key=repr)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found.collect())


def test_without_benchmarks(spark, tables_dir):
    docs = documents(spark, [(1, prose(1)), (2, f"{prose(2)} {prose(9, 12)} {prose(3)}"), (3, None), (None, "")])
    assert kept(corpus_pipeline.without_benchmarks(spark, docs, tables_dir)) == sorted([(1, prose(1)), (3, None), (None, "")], key=repr)


def test_stages_take_empty_tables(spark, tables_dir):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert kept(stage(spark, documents(spark, []), tables_dir)) == []


def test_whole_pipeline(spark, sf0001):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
        pytest.skip("TOKENIZER_DIR names no folder with the tokenizer")
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and len({r.doc_id for r in rows}) == len(rows)
    assert all(len(r.token_ids) == 4 * r.n_tokens > 0 for r in rows)
