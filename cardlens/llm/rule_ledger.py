"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. ``rule_ledger`` stores what was measured and, in one
64-bit number, which rules the document fails. Policies are versioned sets of rules; applying one
to the ledger is a single bitwise test, so a changed policy never reads the texts again.
``policy_effects`` compares policies and shows what each rule removes on its own.

All steps are built-in column expressions. Texts are read whole. A word is a run of characters
other than space and the control characters 9 to 13. A null or empty text has no words, measures
zero everywhere and fails ``too_few_words``. Rows keep their other columns; an input column with
the name of a result column is replaced. Repeated rows are judged one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals",
            "n_stutters")

#: Rules in bit order. New rules go to the end, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "stuttering": "100 * n_stutters > 40 * n_words",
}

#: Versioned policies: the rules that a document must not fail. "clean" policies accept short texts.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "full-1": ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines",
               "odd_word_length", "shouting", "stuttering"),
    "clean-1": ("many_symbols", "repeated_lines", "odd_word_length", "shouting", "stuttering"),
}


def policy_mask(policy: str) -> int:
    """The failure bits that a policy forbids."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeat_words(places: Column) -> Column:
    """Words covered by repeated windows; ``places``: (fingerprint, position) in order."""
    def repeated(x: Column, i: Column) -> Column:
        same = [F.coalesce(F.get(places, i + k)["h"] == x["h"], F.lit(False)) for k in (-1, 1)]
        return same[0] | same[1]

    starts = F.sort_array(F.transform(F.filter(places, repeated), lambda x: x["i"]))
    state = F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last"))
    return F.aggregate(
        starts, state,
        lambda s, i: F.struct((s["n"] + F.least(F.lit(REPEAT_WINDOW), i - s["last"])).alias("n"),
                              i.alias("last")),
        lambda s: s["n"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``MEASURES`` columns (long) to documents.

    Repeated words are those inside windows of eight words found at least twice in the same text,
    the first occurrence included. Only texts that have such a window pay for locating it.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    length = F.length(whole)
    parts = docs.select(
        *kept,
        F.filter(F.split(whole, r"[ \t-\r]+"), lambda w: w != "").alias("__words"),
        F.filter(F.split(whole, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "")) != "")
        .alias("__lines"),
        F.length(F.translate(whole, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (length - F.length(F.translate(whole, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (length - F.length(F.translate(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long")
        .alias("n_capitals"))
    windows = F.size("__words") - (REPEAT_WINDOW - 1)
    hashed = parts.withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_stutters": F.size(F.filter("__words", lambda w, i: F.coalesce(
            F.get("__words", i - 1) == w, F.lit(False)))).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.when(windows > 1, F.transform(
            F.sequence(F.lit(1), windows),
            lambda i: F.xxhash64(F.slice("__words", i, REPEAT_WINDOW)))),
    }).drop("__words", "__lines")
    placed = hashed.withColumn("__places", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ).drop("__windows")
    measured = placed.withColumn(
        "n_repeat_words", F.coalesce(_repeat_words(F.col("__places")), F.lit(0)).cast("long"))
    return measured.select(*[F.col(f"`{c}`") for c in docs.columns if c not in MEASURES], *MEASURES)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with their measurements and ``failed_rules``, a long with one bit per rule."""
    measured = measure(docs, text).drop("failed_rules")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(0) for k, rule in enumerate(RULES.values())]
    judged = measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))
    entry = [*MEASURES, "failed_rules"]
    # One generated entry per document: a filter on it cannot move below the measuring, where Spark
    # would evaluate each measure anew inside the condition.
    return judged.select(*[F.col(f"`{c}`") for c in judged.columns if c not in entry],
                         F.inline(F.array(F.struct(*entry))))


def passes(policy: str, bits: str = "failed_rules") -> Column:
    """Whether a ledger row satisfies a policy."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def policy_effects(ledger: DataFrame, bits: str = "failed_rules") -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that only this rule removes.

    The ledger is first reduced to one count per distinct set of failure bits, of which there are
    at most two to the number of rules; every policy is then evaluated on those few rows.
    """
    counts = ledger.groupBy(F.col(bits).alias("bits")).agg(F.count("*").alias("n"))
    rows = [F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                     F.lit(policy_mask(policy)).cast("long").alias("mask"),
                     F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
            for policy, rules in POLICIES.items() for rule in rules]
    tried = counts.select("bits", "n", F.explode(F.array(*rows)).alias("p")).select("bits", "n", "p.*")
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    alone = F.col("bits").bitwiseAND(F.col("mask")) == F.col("bit")
    return (tried.groupBy("policy", "rule")
            .agg(F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_only_this_rule"),
                 F.sum("n").alias("n_documents")))
