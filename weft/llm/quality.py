"""A ledger of quality rules: each rule is evaluated once, policies are applied to its bits.

``rule_ledger`` measures every text and stores which rules it fails as the bits of one number.
A policy is a named set of rules: applying one, changing one or asking what a rule costs reads the
ledger, never the texts again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.tables import SPACES, computed_once, read_documents

WINDOW = 5

#: Each rule's condition for failing, over the measurements; a rule's place gives its bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 5 * word_chars",
}

#: Versions of the policy; a document is kept if it fails none of the rules named.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "standard": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def measure(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``MEASURES`` of every text; a null text measures like an empty one.

    Repeated windows are found inside the row by sorting hashes of the windows with their places,
    which takes n log n steps for n words, and only where some hash occurs twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = computed_once(
        docs, [id_col],
        words=F.array_remove(F.split(text, SPACES), ""), lines=with_words,
        n_symbols=F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"))
    simple = [id_col, "n_symbols", "n_capitals"]
    counted = computed_once(
        split, simple,
        n_words=F.size("words").cast("long"), n_lines=F.size("lines").cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
        hashes=F.transform("words", lambda word: F.xxhash64(word)))
    simple += ["n_words", "n_lines", "n_dup_lines", "word_chars"]
    last = F.size("hashes") - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    hashed = computed_once(counted, simple, windows=F.transform(
        starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])))
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    ordered = computed_once(hashed, simple, w=F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed)))
    twice = F.filter("w", lambda x, i: F.coalesce(x["h"] == F.get("w", i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("w", i + 1)["h"], F.lit(False)))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda a, i: F.struct((i + WINDOW).alias("end"),
                              (a["words"] + WINDOW - F.greatest(a["end"] - i, F.lit(0))).alias("words")),
        lambda a: a["words"])
    return ordered.select(*simple, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).select(
        id_col, *MEASURES)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: Mapping[str, str] = RULES) -> DataFrame:
    """One row per document: its measurements and ``failed``, the bits of the rules it fails.

    Null and empty texts have no words. Repeated ids and null ids get a row each. Columns other
    than the two named are ignored, so their names cannot clash with the measurements.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(rules.values())]
    return measure(own, "doc_id", "text").withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(rules).index(name) for name in set(policy))


def passes(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(policy_mask(policy, rules)) == 0


def rule_ablation(ledger: DataFrame, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it rejects.

    Rows are first counted by their failure bits, so what follows is as small as the rule set.
    """
    mask = policy_mask(policy, rules)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).count()
    ruled = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(1 << k).alias("bit"))
        for k, name in enumerate(rules) if mask >> k & 1])).alias("r")
    fails, alone = F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("bits") == F.col("r.bit")
    total = lambda which: F.sum(F.when(which, F.col("count")).otherwise(0))
    return counts.select("bits", "count", ruled).groupBy("r.rule").agg(
        total(fails).alias("failed"), total(alone).alias("rejected_by_it_alone"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for every document."""
    ledger = rule_ledger(read_documents(spark, base_dir))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failed",
        (~passes(POLICIES["basic"])).alias("base_failed"), passes(POLICIES["standard"]).alias("kept"))


def keep_good_documents(docs: DataFrame, policy: Sequence[str] = POLICIES["standard"], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts fail no rule of the policy, judged where they are read, without a join."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return rule_ledger(rows, id_col="row").where(passes(policy)).select("doc_id.*")
