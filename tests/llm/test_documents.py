"""The document operators against plain versions in Python, on small tables and on rows made up here."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caseload.llm import bpe, decontamination, language_model, license_scan, quality_rules, repeats, sharding, simhash

SCHEMA = "doc_id bigint, text string, ledger string, document string, key string, bits bigint"
LONG = " ".join(random.Random(5).choices("the of stone river went under moon old house".split(), k=3000))
# Made up for the test: empty, missing and very long texts, copies, and columns named like the operators' own.
TEXTS = [None, "", " \n ", "word", "Ünï çödé wörds", LONG, LONG + " end", LONG, "a b c d e f g h " * 9, "a b c d e f g h " * 9]
ROWS = [(k, text, "x", "y", "z", 7) for k, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def table(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_repeated_words():
    assert quality_rules.repeated_words(b"a b c d e f g h".split()) == 0
    assert quality_rules.repeated_words(b"a b c d e f g h x a b c d e f g h".split()) == 16
    assert quality_rules.repeated_words([b"a"] * 10) == 10


def test_ledger_and_ablations(docs, none):
    ledger = quality_rules.rule_ledger(docs)
    rows = {r.doc_id: r.ledger for r in ledger.collect()}
    assert rows[0].n_words == rows[1].n_words == 0 and rows[4].word_chars == 12
    assert rows[8].n_repeat_words == 72
    few = quality_rules.rule_mask(["few_words"])
    assert {k for k, r in rows.items() if r.failed & few} == {0, 1, 2, 3, 4}
    costs = {r.rule: r for r in quality_rules.ablations(ledger, {"base": quality_rules.BASE}).collect()}
    assert costs["few_words"].regained == 5 and costs["few_words"].rejected >= 7
    assert quality_rules.rule_ledger(none).count() == 0


def test_words_said_over_and_over_fail(spark):
    # Made up for the test: words repeated in runs too short for a passage, and prose with a doubled word.
    junk = " ".join(f"{word} " * 6 for word in "this thing makes no sense at all".split())
    docs = spark.createDataFrame([(1, junk), (2, "he said that that was all " + " ".join(map(str, range(100, 130))))], "doc_id int, text string")
    failed = {r.doc_id: r.ledger.failed for r in quality_rules.rule_ledger(docs).collect()}
    assert failed == {1: quality_rules.rule_mask(["echoes"]), 2: 0}


def components(prints, distance):
    """The smallest id reachable over fingerprints that differ in up to `distance` bits."""
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in prints}


@pytest.mark.parametrize("crowded", [256, 1])
def test_simhash_components(spark, sf0001, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    docs = table(spark, sf0001)
    found = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    prints = {k: r.bits % (1 << 64) for k, r in found.items()}
    assert {k: r.component for k, r in found.items()} == components(prints, 2)


def test_simhash_odd_rows(docs, none):
    found = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    assert [found[k].component for k in (0, 1, 2, 7, 9)] == [0, 0, 0, 5, 8]
    assert simhash.simhash_components(none).count() == 0


def without_repeats(texts, length, keep_first):
    places = defaultdict(list)
    for number, text in enumerate(texts):
        for start in range(len(text) - length + 1):
            places[text[start : start + length]].append((number, start))
    gone = [bytearray(len(text)) for text in texts]
    for found in places.values():
        for number, start in found[keep_first:] if len(found) > 1 else []:
            gone[number][start : start + length] = b"\1" * length
    return [bytes(c for c, g in zip(text, mask, strict=True) if not g) for text, mask in zip(texts, gone, strict=True)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowded", [50_000, 1])
def test_remove_repeats(docs, keep_first, crowded):
    found = repeats.remove_repeats(docs, length=40, keep_first=keep_first, crowded=crowded)
    kept = [bytes(r.repeats.kept) for r in found.orderBy("doc_id").collect()]
    assert kept == without_repeats([(text or "").encode() for text in TEXTS], 40, keep_first)


@pytest.mark.parametrize("crowded", [50_000, 1])
def test_repeated_rows_keep_the_first_passage(spark, crowded):
    # Made up for the test: two equal rows, and a later document that shares the middle of their text.
    shared = LONG[2000:2300]
    first, later = f"{LONG[:200]} {shared} {LONG[500:700]}", f"{LONG[900:1100]} {shared} {LONG[1300:1500]}"
    docs = spark.createDataFrame([(1, first), (1, first), (2, later)], "doc_id int, text string")
    found = repeats.remove_repeats(docs, length=100, crowded=crowded, as_text=True).collect()
    expected = without_repeats([first.encode(), later.encode()], 100, True)
    assert sorted((r.doc_id, r.repeats.kept) for r in found) == [(1, first), (1, first), (2, expected[1].decode())]
    assert len(expected[1]) < len(later)


def test_remove_repeats_of_nothing(none):
    assert repeats.remove_repeats(none).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_find_test_items(spark, block_bytes):
    # Made up for the test: items longer and shorter than a window, one without words, one twice.
    items = [("a", "One two, three four five SIX seven"), ("b", "short one"), ("c", "?!"), (None, None), ("a", "short one")]
    texts = ["x one two three-four five y", "two three four five six seven short one", "shortone", None, "short  ONE short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_test_items(docs, benchmark, window=5, block_bytes=block_bytes)
    rows = {r.doc_id: tuple(r.overlap) for r in found.collect()}
    assert rows == {0: (7, 5, ["a"]), 1: (8, 8, ["a", "b"]), 2: (1, 0, []), 3: (0, 0, []), 4: (4, 4, ["a", "b"])}
    assert decontamination.find_test_items(docs, benchmark.limit(0)).filter("overlap.n_hit > 0").count() == 0


def test_encoding_agrees_with_the_library(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the tokenizer")
    with open(path) as file:
        config = file.read()
    library, own = tokenizers.Tokenizer.from_file(path), bpe.WordTokenizer(config)
    pick = random.Random(1)
    texts = ["ΑΣ İ <|endoftext|>Don't", ""] + ["".join(pick.choices("aaabcdehinorst'l1 é", k=40)) for _ in range(500)]
    texts += [r.text for r in table(spark, odd).select("text").collect() if r.text]
    # Every character of the first two planes, control characters too, by itself and inside a word.
    characters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts += [" ".join(f"{c} ab{c}cd" for c in characters[k : k + 500]) for k in range(0, len(characters), 500)]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = own.encode(text)
        assert ids.tolist() == expected.ids
        assert own.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)
    encoded = bpe.encode_texts(table(spark, odd), config).filter("text IS NULL").select("token_ids.*").distinct().collect()
    assert [tuple(r) for r in encoded] == [(0, b"")]


def test_scores(spark, sf0001, monkeypatch, none):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 100_000)
    docs = table(spark, sf0001)
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    words = {r.doc_id: (r.text or "").encode().lower().split() for r in docs.collect()}
    counts = Counter(w for k, own in words.items() if k % 5 != 1 for w in own)
    for r in rows:
        assert r.n_tokens == len(words[r.doc_id]) + 1
        assert r.n_known == sum(w in counts for w in words[r.doc_id]) + 1
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(none, F.lit(False)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, sf001, none):
    docs = table(spark, sf001)
    rows = sharding.balanced_shards(docs, shards=7).join(docs, "doc_id").collect()
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, size in sizes.items() for k in range(size)}
    groups = defaultdict(list)
    for r in rows:
        groups[r.text].append(r.shard)
    assert all(len(set(g)) == 1 for g in groups.values() if 1 < len(g) < 20)
    assert sharding.balanced_shards(none).count() == 0


def test_copies_stay_together_where_every_text_has_one(spark):
    docs = spark.range(4800).selectExpr("id AS doc_id", "concat('text ', id % 2400) AS text")
    rows = sharding.balanced_shards(docs).collect()
    assert set(Counter(r.shard for r in rows).values()) == {200}
    shards = defaultdict(set)
    for r in rows:
        shards[r.doc_id % 2400].add(r.shard)
    assert sum(len(own) > 1 for own in shards.values()) < sharding.SHARDS


def test_groups_that_fit_into_a_shard_stay_whole(spark):
    # Made up for the test: groups of 10 % to 90 % of a shard, one of more than two shards, and a NULL text's copies.
    groups = {"a": 180, "b": 100, "c": 100, "d": 20, "e": 20, "f": 430, None: 30}
    texts = [text for text, size in groups.items() for _ in range(size)]
    texts += [f"own {k}" for k in range(1600 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sharding.balanced_shards(docs, shards=8).collect()
    assert Counter(r.shard for r in rows) == dict.fromkeys(range(8), 200)
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s in range(8) for k in range(200)}
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
        content = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(content) + 8, zlib.crc32(content))
    assert {text: len(shards[text]) for text in groups} == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 3, None: 1}


def test_exchanges_keep_the_shards_sizes():
    # A ring of wishes, and a chain that ends where a document without equals is free to go.
    for moves, free in [({(0, 1): 5, (1, 2): 4, (2, 0): 7}, {}), ({(0, 1): 3, (1, 2): 3}, {2: 2})]:
        allowed, returned = sharding.exchange_quotas(Counter(moves), Counter(free))
        flow = Counter()
        for (a, b), count in [*allowed.items(), *returned.items()]:
            flow[a] -= count
            flow[b] += count
        assert not any(flow.values()) and any(allowed.values())
        assert all(count <= moves[pair] for pair, count in allowed.items())


def test_licenses(spark, sf0001):
    notice = "Released under the MIT License."
    # Made up for the test.
    rows = [(-1, f"some words\n{notice}"), (-2, None), (-3, "a licensed plumber"), (-3, notice)]
    docs = table(spark, sf0001).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = defaultdict(list)
    for r in license_scan.find_licenses(docs).collect():
        found[r.doc_id].append(r.licenses)
    assert found[-1] == [["MIT"]] and found[-2] == [[]] and found[-3] == [["MIT"], ["MIT"]]
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_licenses_in_other_words(spark, sf0001):
    # Usual notices, and below them texts that give notice of none of the families. Ids are made up for the test.
    notices = {
        "Licensed under the MIT License": ["MIT"],
        "Released  under the\nMIT License": ["MIT"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
        "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights": ["MIT"],
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License "
        "as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.": ["GPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "Licensed under CC-BY-NC 4.0": ["CC-BY-NC-4.0"],
        "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "Use of this source code is governed by a BSD-style\nlicense": ["BSD-3-Clause"],
        "Dual-licensed under the MIT License, or under the Apache License, Version 2.0": ["Apache-2.0", "MIT"],
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3": [],
        "Licensed under CC BY-NC-SA 4.0": [],
        "under the\n\nMIT License": [],
        "a license for the students of MIT": [],
    }
    rows = [(-k, f"{LONG[:900]}\n{notice}\n{LONG[900:1500]}") for k, notice in enumerate(notices, 1)]
    docs = table(spark, sf0001).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {r.doc_id: r.licenses for r in license_scan.find_licenses(docs).filter("doc_id < 0").collect()}
    assert {notice: found[-k] for k, notice in enumerate(notices, 1)} == notices


def test_licenses_that_no_notice_confirms(spark, sf001):
    # Made up for the test: wordings that the notices don't cover, licences of no family, and words used otherwise.
    notices = {
        "You can use this file under MIT terms, says the MIT license text": ["MIT"],
        "This project uses the Apache license, version 2": ["Apache-2.0"],
        "Made available under the Eclipse Public License": [license_scan.UNKNOWN],
        "Released under the ISC licence": [license_scan.UNKNOWN],
        "The driver lost his license near the bridge": [],
    }
    own = spark.createDataFrame([(-k, notice) for k, notice in enumerate(notices, 1)], "doc_id bigint, text string")
    docs = table(spark, sf001).select("doc_id", "text").cache()
    found = {r.doc_id: r for r in license_scan.find_licenses(docs.union(own)).collect()}
    assert {notice: found[-k].unconfirmed for k, notice in enumerate(notices, 1)} == notices
    announced = {"Released under the MIT License.": "MIT", "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    for r in docs.collect():
        for notice, family in announced.items():
            assert (notice in (r.text or "")) == (family in found[r.doc_id].licenses)
    clean = [r for r in docs.collect() if "icense" not in (r.text or "")]
    assert sum(bool(found[r.doc_id].unconfirmed) for r in clean) <= len(clean) / 100


def test_one_wrong_passage_does_not_set_the_threshold():
    scored = [(0.99, False)] + [(0.9, True)] * 200 + [(0.01, False)] * 50
    assert 0.01 <= license_scan.threshold(scored) < 0.9
    assert license_scan.threshold([(0.2, False), (0.1, False)]) == 0.2


def test_helper_columns_leave_documents_alone(spark):
    columns = ["repeats_key", "repeats_key_found", "Repeats_Key_spans", "overlap_block_0"]
    docs = spark.createDataFrame([(1, LONG, *"abcd")], ["doc_id", "text", *columns])
    assert repeats.remove_repeats(docs).select(columns).first() == tuple("abcd")
    benchmark = spark.createDataFrame([("i", LONG)], "item_id string, text string")
    assert decontamination.find_test_items(docs, benchmark).select(columns).first() == tuple("abcd")


def test_tokenizer_splits_frequent_pieces_once():
    # A made-up vocabulary of single characters.
    vocabulary = {name: number for number, name in enumerate(["a", "a</w>", "b", "b</w>", ",</w>", "'</w>"])}
    split = {"type": "Split", "pattern": {"Regex": r"'s|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}}
    config = {"model": {"vocab": vocabulary, "merges": []}, "added_tokens": [], "pre_tokenizer": {"pretokenizers": [split]}}
    own = bpe.WordTokenizer(json.dumps(config))
    assert list(own.encode("ab, b'a\nab,")) == [0, 3, 4, 3, 5, 1, 0, 3, 4]
    own.split_words = None
    assert list(own.encode("b'a\tAB,")) == [3, 5, 1, 0, 3, 4]
