"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger row of a document holds what
was measured and one 64-bit integer whose bit ``i`` says that rule ``i``
failed.  A policy is a named set of rules, so judging the corpus under another
policy, or asking what each rule costs, reads the ledger and never the texts.

Words are runs of characters other than ASCII white space.  A null or empty
text has no words; it fails ``few_words`` and nothing else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.texts import documents, struct_of_text

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: ASCII white space, and the bytes that continue a UTF-8 character.
NOT_COUNTED = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_upper_words bigint"
)


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measures; ``bit`` is never given to another rule."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule(4, "duplicate_lines", "n_lines >= 4 and 100 * n_dup_lines > 40 * n_lines"),
    Rule(5, "upper_case", "100 * n_upper_words > 60 * n_words"),
)

#: Versioned policies: a changed set of rules gets a new name.
POLICIES = {
    "base-1": ("few_words", "repeated_passages"),
    "standard-1": tuple(rule.name for rule in RULES),
}


#: Column that holds the measures while rows are judged.
HELD = "measured_for_quality"


def failure_bits(prefix: str) -> Column:
    """The failure bits of all rules, from measures found under ``prefix``."""
    bits = (f"if({re.sub(r'n_[a-z_]+|word_chars', lambda m: prefix + m[0], rule.fails)}, {1 << rule.bit}L, 0L)" for rule in RULES)
    return F.expr(" | ".join(bits))


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << rule.bit for rule in RULES if rule.name in rules)


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of five words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    starts = [i for i, window in enumerate(windows) if found[window] > 1]
    return WINDOW + sum(min(WINDOW, after - before) for before, after in pairwise(starts))


def measure() -> Callable[[bytes], tuple]:
    def of_text(text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        return (
            len(words),
            len(text.translate(None, NOT_COUNTED)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines),
            len(lines) - len(set(lines)),
            repeated_words(words),
            sum(map(bytes.isupper, words)),
        )

    return of_text


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, the measures, and ``failed``, the failure bits."""
    measured = docs.select(F.col(key), struct_of_text(F.col(text), MEASURES, measure).alias("measured"))
    return measured.select(key, "measured.*", failure_bits("measured.").alias("failed"))


def accepted(failed: Column, policy: str) -> Column:
    """Whether no rule of the policy failed."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents failing it, and documents only it rejects.

    The ledger is first counted by failure bits, of which there are at most
    two to the number of rules, so the texts and the documents are not read again.
    """
    in_policy = mask(POLICIES[policy])
    counts = ledger_rows.groupBy(F.col("failed").bitwiseAND(F.lit(in_policy)).alias("bits")).count()
    rules = ", ".join(f"struct('{r.name}' as rule, {1 << r.bit}L as bit)" for r in RULES if r.name in POLICIES[policy])
    each = counts.select("*", F.expr(f"inline(array({rules}))"))
    return each.groupBy("rule").agg(
        F.sum(F.expr("if(bits & bit = 0, 0L, count)")).alias("failing"),
        F.sum(F.expr("if(bits = bit, count, 0L)")).alias("rejected_by_it_alone"),
    )


def keep_accepted(docs: DataFrame, policy: str = "standard-1", text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that a policy accepts."""
    judged = docs.withColumn(HELD, struct_of_text(F.col(text), MEASURES, measure))
    failed = failure_bits(f"{HELD}.")
    return judged.filter(accepted(failed, policy)).drop(HELD)


def document_quality(spark: SparkSession, tables_dir: str, policy: str = "standard-1") -> DataFrame:
    """Measures, failure bits and verdict of every document under the standard policy."""
    rows = ledger(documents(spark, tables_dir))
    base = accepted(F.col("failed"), "base-1")
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~base).alias("base_failed"),
        (base & accepted(F.col("failed"), policy)).alias("kept"),
        "n_lines",
        "n_upper_words",
        "failed",
    )
