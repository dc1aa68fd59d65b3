"""Periodic runs, the n-gram join and resampling against plain versions in Python, on rows made up here."""

import random
import re
import zlib
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest

from caseload.llm import ngram_join, periodic_runs, queries, resampling

WORDS = "the of stone river went under moon old house sea".split()
# Columns named like the operators' own ones.
SCHEMA = "doc_id bigint, text string, document string, runs string, n bigint, same bigint"


def table(spark, texts):
    return spark.createDataFrame([(*row, "x", "y", 1, 2) for row in texts], SCHEMA)


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted(([s, length, p] for (s, length), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_full_search():
    pick = random.Random(3)
    for _ in range(1500):
        words = pick.choices(range(pick.choice([1, 2, 3, 5])), k=pick.randrange(90))
        for _ in range(pick.randrange(3) if len(words) > 8 else 0):
            start, period = pick.randrange(len(words)), pick.randrange(1, 8)
            for at in range(start + period, pick.randrange(start, len(words))):
                words[at] = words[at - period]
        assert periodic_runs.runs_of(np.array(words, np.int64)).tolist() == plain_runs(words)


def test_long_texts_are_searched_in_parts(monkeypatch):
    monkeypatch.setattr(periodic_runs, "POINTS", 50)
    words = [1, 2, 3] * 40 + list(range(9, 60)) + [5] * 9
    assert periodic_runs.runs_of(np.array(words)).tolist() == plain_runs(words) == [[0, 120, 3], [171, 9, 1]]


def test_collapsed_texts(spark):
    texts = [(0, None), (1, ""), (2, " \n"), (3, "a b " * 5 + "c"), (3, "a b " * 5 + "c"), (4, "no no no no no no, d d d d d d d")]
    docs = table(spark, texts)
    rows = sorted((r.doc_id, r.runs.n_words, r.runs.collapsed) for r in periodic_runs.collapse_runs(docs).collect())
    assert rows == [(0, 0, ""), (1, 0, ""), (2, 0, ""), (3, 11, "a b c"), (3, 11, "a b c"), (4, 13, "no no no no no no, d")]
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert digests[3][1:6] == (1, 0, 10, 2, 5000) and digests[3].runs_sha256 == sha256(b"0,10,2\n").hexdigest()
    assert digests[0][1:6] == (0, None, None, None, None) and digests[0].collapsed_sha256 == sha256(b"").hexdigest()
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_the_strongest_run_says_its_period_most_often():
    words = b" ".join([b"a b"] * 4 + [b"x"] + [b"c d e"] * 5 + [b"y"] + [b"f g"] * 5)
    _, starts, lengths, periods, strongest, _ = periodic_runs._collapsed(words)
    assert [Fraction(a, b) for a, b in zip(lengths, periods, strict=True)] == [4, 5, 5] and starts[strongest] == 9


def plain_components(texts, width=3, percent=90):
    sets = {}
    for name, text in texts:
        words = (text or "").encode().lower().split()
        sets[name] = {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    root = {name: name for name in sets}

    def find(name):
        while root[name] != name:
            name = root[name]
        return name

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {name: (len(own), find(name)) for name, own in sets.items()}


@pytest.mark.parametrize("chunk", [20_000, 8 << 20])
def test_links_equal_a_full_comparison(spark, monkeypatch, chunk):
    monkeypatch.setattr(ngram_join, "CHUNK_BYTES", chunk)
    pick = random.Random(2)
    originals = [pick.choices(WORDS, k=size) for size in (40, 80, 150, 150)]
    texts = [(0, None), (1, ""), (2, "a b"), (3, "A  b"), (4, "a"), (5, " ".join(WORDS * 800))]
    for name in range(6, 300):
        words = [*pick.choice(originals)]
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3, 5])):
            words[pick.randrange(len(words))] = pick.choice([f"x{pick.randrange(50)}", "the"])
        texts.append((name, " ".join(words)))
    rows = ngram_join.link_similar(table(spark, [*texts, texts[-1]])).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(texts)


def test_no_documents_no_links(spark):
    assert ngram_join.link_similar(table(spark, [(1, "a b c")]).limit(0)).count() == 0


def plain_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_long_texts_are_scanned_in_pieces(monkeypatch):
    text = " ".join(random.Random(4).choices([*WORDS, "a-b", "--"], k=200)).encode()
    whole = Counter(run for _, runs in resampling.word_runs(text) for run in runs)
    for piece in (1, 9, 40):
        monkeypatch.setattr(resampling, "PIECE", piece)
        assert Counter(run for _, runs in resampling.word_runs(text) for run in runs) == whole


def test_draws_equal_a_plain_version(spark):
    pick = random.Random(4)
    texts = [(0, None), (1, ""), (2, "--"), (3, "One"), (4, "two Çwords"), (5, " ".join(WORDS * 500))]
    texts += [(name, " ".join(pick.choices([*WORDS, "Ünder-way", "7.5"], k=pick.randrange(5, 60)))) for name in range(6, 300)]
    target = [(0, "the stone went under the old moon"), (1, None), (2, "river sea")]
    found = resampling.draw_like_target(table(spark, texts), table(spark, target)).collect()

    known = {name: plain_buckets(text) for name, text in texts}
    own = Counter(b for _, buckets in known.values() for b in buckets)
    wanted = Counter(b for _, text in target for b in plain_buckets(text)[1])
    s, t = own.total() + 10_000, wanted.total() + 10_000
    gain = [floor(1000 * log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in range(10_000)]
    weights = {name: sum(gain[b] for b in buckets) for name, (_, buckets) in known.items()}
    chance = {name: (int(sha256(f"42:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32 for name in known}
    scores = {name: weights[name] + floor(-1000 * log(-log(chance[name]))) for name in known}
    may = sorted((-scores[name], name) for name, (words, _) in known.items() if words >= 20)
    ranks = {name: rank for rank, (_, name) in enumerate(may[: 5 * len(may) // 100], 1)}
    assert {tuple(r) for r in found} == {(name, len(known[name][1]), weights[name], scores[name], ranks.get(name)) for name in known}


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = table(spark, [(1, " ".join(WORDS * 3))] * 40 + [(2, None)])
    ranks = sorted(r["rank"] for r in resampling.draw_like_target(docs, docs).collect() if r["rank"])
    assert ranks == [1, 2] and resampling.draw_like_target(docs.limit(0), docs).count() == 0
