"""Document quality as a ledger: every rule is evaluated once per document and leaves one bit.

A policy is a version name and the set of rules that reject. Applying a policy, changing it or
asking what each of its rules costs needs only the stored bits, never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import eq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrow

WINDOW = 8
BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations", "n_echoes")


class Rule(NamedTuple):
    """A named test on the measures; where it is true, the rule's bit is set."""

    name: str
    fails: Callable[[Column], Column]


#: A rule's position is its bit, so new rules go to the end.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("exclamations", lambda m: 10 * m["n_exclamations"] > 3 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 10 * m["n_dup_lines"] > 7 * m["n_lines"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"])),
    Rule("echoes", lambda m: 5 * m["n_echoes"] > m["n_words"]),
)
BASE = ("few_words", "repeated_passages")

POLICIES = {
    "base": BASE,
    "strict": tuple(rule.name for rule in RULES),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of `window` words that the list holds twice or more."""
    runs = list(zip(*(words[k:] for k in range(window)), strict=False))
    once: set = set()
    again = {run for run in runs if run in once or once.add(run)}
    if not again:
        return 0
    covered = end = 0
    for start, run in enumerate(runs):
        if run in again:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text; echoes are words that equal the word before them."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, BLANKS).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        text.count(b"!"),
        sum(map(eq, words, words[1:])),
    )


def rule_mask(names: Iterable[str], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << bit for bit, rule in enumerate(rules)}
    return sum(bits[name] for name in set(names))


def failures(ledger: Column, names: Iterable[str], rules: tuple[Rule, ...] = RULES) -> Column:
    """The ledger's failure bits that belong to the named rules; 0 where all of them pass."""
    return ledger["failed"].bitwiseAND(F.lit(rule_mask(names, rules)).cast("long"))


def rule_ledger(
    docs: DataFrame, text: str = "text", ledger: str = "ledger", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Every row of `docs` with a struct column `ledger`: the measures, and in `failed` the rules' bits.

    Words are runs of anything but ASCII white space. A NULL text is measured as an empty one.
    Rows are judged one by one, so repeated rows all stay. A column of the ledger's name is replaced.
    """
    fields = dict.fromkeys(MEASURES, "bigint")
    measured = docs.withColumn(ledger, arrow.for_each(arrow.utf8(docs, text), measure_text, fields))
    measures = F.col(ledger)
    bits = [F.when(rule.fails(measures), 1 << bit).otherwise(0) for bit, rule in enumerate(rules)]
    failed = reduce(Column.bitwiseOR, bits).cast("long")
    return measured.withColumn(ledger, measures.withField("failed", failed))


def ablations(
    ledgers: DataFrame,
    policies: dict[str, tuple[str, ...]] = POLICIES,
    ledger: str = "ledger",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """What every rule costs: one row per policy and rule, from the stored bits alone.

    `rejected` counts the documents that the policy rejects, `failed` those among them that the rule
    fails, and `regained` those that would be kept if the policy dropped this one rule.
    """
    sums, rows = [], []
    for policy, names in policies.items():
        bits = failures(F.col(ledger), names, rules)
        for name in names:
            bit, key = rule_mask([name], rules), len(rows)
            tests = {"rejected": bits != 0, "failed": bits.bitwiseAND(F.lit(bit).cast("long")) != 0, "regained": bits == bit}
            sums += [F.count_if(test).alias(f"{what}_{key}") for what, test in tests.items()]
            columns = [F.col(f"{what}_{key}").alias(what) for what in tests]
            rows.append(F.struct(F.lit(policy).alias("policy"), F.lit(name).alias("rule"), *columns))
    return ledgers.agg(*sums).select(F.inline(F.array(*rows)))
