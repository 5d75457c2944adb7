"""Rule-based document quality: one ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so another policy, or the effect of leaving a rule
out, is a bitwise operation on the ledger and never reads the texts again.

A null text counts as empty: it has no words and fails the word-count rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.llm.words import BLANKS, bind, word_array

# Words in a window; a window found twice in a text marks all its words as repeated.
WINDOW = 8

# The rules in bit order, as SQL over the measurements: true where a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}

# Policies by version: the rules whose failure rejects a document.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def _repeated_words(words: Column) -> Column:
    """Words covered by windows whose word sequence occurs at least twice in the text."""
    def paired(step):
        return lambda h: F.zip_with(h, F.slice(h, step + 1, F.greatest(F.size(h) - step, F.lit(0))), lambda a, b: F.xxhash64(a, b))

    def covered(starts):
        gaps = F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated_starts(ordered):
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        marked = F.transform(ordered, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["i"]))
        return F.sort_array(F.filter(marked, lambda p: p.isNotNull()))

    def count(windows):
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        some = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(some, bind(bind(ordered, repeated_starts), covered)).otherwise(F.lit(0).cast("long"))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    eights = bind(bind(bind(hashed, paired(1)), paired(2)), paired(4))
    windows = F.slice(eights, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return bind(windows, count)


def _measure(text: Column) -> Column:
    """All measurements of a text as one struct."""
    def of_lines(lines):
        return F.struct(F.size(lines).cast("long").alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("dup"))

    lines = bind(F.filter(F.split(text, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]")), of_lines)
    return bind(word_array(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        _repeated_words(words).alias("n_repeat_words"),
    ))


def _mask(rules: Sequence[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def quality_ledger(docs: DataFrame, keep_rows: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, the measurements, and ``failed`` with one bit per failed rule.

    With ``keep_rows`` the whole input row comes along as the struct ``doc``.
    """
    row = [F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")] if keep_rows else []
    measured = docs.select(docs["doc_id"].alias("doc_id"), *row, _measure(F.coalesce(docs["text"], F.lit(""))).alias("m"))
    carried = ["doc"] if keep_rows else []
    ledger = measured.select(
        "doc_id", *carried, "m.n_words", "m.word_chars", "m.n_symbols",
        F.col("m.lines.n").alias("n_lines"), F.col("m.lines.dup").alias("n_dup_lines"), "m.n_repeat_words",
    )
    bits = [F.when(F.expr(failing), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, failing in enumerate(RULES.values())]
    return ledger.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits))


def rejected(policy: str) -> Column:
    """True for ledger rows that fail a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(_mask(POLICIES[policy])).cast("long")) != 0


def accepted_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass the policy, with their columns unchanged."""
    return quality_ledger(docs, keep_rows=True).filter(~rejected(policy)).select("doc.*")


def rule_ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of the policy does: documents that fail it, and those that only it rejects.

    The ledger is first counted by failure bits, which are few, whatever its length.
    """
    mask = F.lit(_mask(POLICIES[policy])).cast("long")
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    names: Mapping[str, int] = {r: _mask([r]) for r in POLICIES[policy]}
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).cast("long").alias("bit")) for r, b in names.items()]))
    hits = patterns.select("failed", "n", rules.alias("r")).filter(F.col("failed").bitwiseAND(F.col("r.bit")) != 0)
    return hits.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum("n").alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )
