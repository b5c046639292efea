"""Mixing sources by temperature, within a budget of words.

A source's share of the words is raised to an exponent between 0 and 1 and the results are
normalised: 1 keeps the natural mix, 0 gives every source the same weight. The exponent is found
by bisection: the smallest one, so the most even mix, that repeats no source too often, or the one
that gives a wanted entropy. The weights are then realised as permutations of each source's documents:
whole passes first, then the start of one more pass until the source's part of the budget is spent.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.llm.tables import read_documents, staged

#: Words in one block of a permutation, about; only the last block of a source is cut by document.
BLOCK_WORDS = 1_000_000
STEPS = 30


def source_sizes(docs: DataFrame) -> DataFrame:
    """Rows ``(source, words, share)``: one per source, its words and its part of them all."""
    sizes = staged(docs.groupBy("source").agg(F.sum("words").alias("words")).where("words > 0"), "source-sizes")
    total = sizes.agg(F.sum("words")).first()[0] or 1
    return sizes.withColumn("share", F.col("words") / F.lit(total))


def find_exponent(sizes: DataFrame, budget: float, max_repeats: float | None = None,
                  entropy: float | None = None) -> float:
    """The exponent in [0, 1] for a repetition limit or for an entropy in bits; give one of the two.

    The limit is the most passes over any one source that a budget of ``budget`` words may take.
    Each step is one sum over the table of sources, which may be of any length. If even the natural
    mix breaks the limit, or has more entropy than wanted, the result is 1.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give a repetition limit or an entropy")

    def too_even(exponent: float) -> bool:
        part = F.pow("share", F.lit(exponent))
        norm, log_sum, most = sizes.agg(
            F.sum(part), F.sum(part * F.log2(part)), F.max(part / F.col("words"))).first()
        if norm is None:
            return False
        if entropy is not None:
            return log2(norm) - log_sum / norm > entropy
        return most / norm * budget > max_repeats

    if not too_even(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def draw(docs: DataFrame, sizes: DataFrame, exponent: float, budget: float, seed: int = 0,
         keep: Sequence[str] = ()) -> DataFrame:
    """Rows ``(id, source, pass, block, place, position)``: the drawn documents, to be read in order of ``position``.

    Columns of ``docs`` named in ``keep`` follow.

    ``position`` is how far into its source's whole draw a document comes, from 0 to 1. So every source runs
    from the beginning of training to its end, and each stretch holds the sources by their weights. A source's last pass is dealt into blocks by a hash. Blocks before the budget's end are taken
    whole, so only one block of each source is ordered document by document: no task sorts a
    source. A document that would cross the end of the budget is the last one taken.
    """
    norm = sizes.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    wanted = sizes.select(
        F.col("source").alias("of"),
        # Rounded, so that a source meant to be read a whole number of times is.
        F.round(F.pow("share", F.lit(exponent)) / norm * budget / F.col("words"), 9).alias("passes"),
        "words", F.ceil(F.col("words") / BLOCK_WORDS).alias("blocks"))
    known = docs.join(wanted.withColumnRenamed("words", "source_words"), F.col("source").eqNullSafe(F.col("of")))
    whole = F.floor("passes").cast("int")
    random = lambda of: F.xxhash64(F.lit(seed), of, F.col("id"))
    full = known.where(whole > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), whole)))
    part = known.withColumn("pass", whole + 1).withColumn(
        "rest", (F.col("passes") - whole) * F.col("source_words")).where("rest > 0")
    dealt = lambda rows: rows.withColumn("block", F.pmod(random(F.col("pass")), "blocks")).withColumn(
        "place", F.xxhash64(F.lit(seed), "pass", "id", F.lit("place")))
    part = dealt(part)
    sums = part.groupBy("source", "block").agg(F.sum("words").alias("block_words"))
    before = F.sum("block_words").over(Window.partitionBy("source").orderBy("block")) - F.col("block_words")
    starts = staged(sums.select(F.col("source").alias("of2"), F.col("block").alias("at"), "block_words",
                                before.alias("before")), "mixing-blocks")
    placed = part.join(starts, F.col("source").eqNullSafe(F.col("of2")) & (F.col("block") == F.col("at"))).where(
        "before < rest")
    inside = placed.where("before + block_words <= rest")
    within = F.sum("words").over(Window.partitionBy("source", "block").orderBy("place", "id")) - F.col("words")
    cut = placed.where("before + block_words > rest").withColumn("within", within).where("before + within < rest")
    into_block = F.col("place") / 2.0**64 + 0.5
    into_draw = (F.col("pass") - 1 + (F.col("block") + into_block) / F.col("blocks")) / F.col("passes")
    out = ["id", "source", "pass", "block", "place", F.least(into_draw, F.lit(1.0)).alias("position"), *keep]
    return dealt(full).select(out).union(inside.select(out)).union(cut.select(out))


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def count_words(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, source, words)`` of every document, for the functions above."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col(id_col).alias("id"), "source", _n_words(text).alias("words"))


def mix_sources(docs: DataFrame, budget_share: float = 1.0, max_repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """Draw ``budget_share`` times the corpus's words, as evenly over sources as ``max_repeats`` allows.

    Returns ``(doc_id, source, pass, block, place, position)``, one row for each time a document is to be read;
    ordering by ``position`` gives the training order, in which every stretch holds the sources by their weights. A null source is a source of its own.
    Documents without words are never drawn. Repeated rows count as often as they come.
    """
    words = staged(count_words(docs), "word-counts")
    sizes = source_sizes(words)
    budget = budget_share * (sizes.agg(F.sum("words")).first()[0] or 0)
    exponent = find_exponent(sizes, budget, max_repeats=max_repeats)
    return draw(words.where("words > 0"), sizes, exponent, budget, seed).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training order of one corpus's worth of words, no source read more than four times."""
    return mix_sources(read_documents(spark, base_dir))


def sample_mix(docs: DataFrame, budget_share: float, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` drawn for ``budget_share`` of its words, none twice: large sources give way first."""
    drawn = mix_sources(docs, budget_share, max_repeats=1.0, seed=seed).select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def repeat_small_sources(docs: DataFrame, max_repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """``docs`` in training order: every row at least once, and rows of smaller sources up to ``max_repeats`` times.

    The largest source is read once and the smallest as often as the limit and an even mix allow; the
    others lie between, by one exponent. The draw is that of ``mix_sources``: reading by the added column
    ``position``, from 0 to 1, every stretch holds the sources by their weights. A null source is a source of
    its own. Rows without words come once, anywhere, and rows without an id are drawn like others. An
    earlier ``position`` is replaced.
    """
    columns = docs.drop("position").columns
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").alias("id"), "source", _n_words(text).alias("words"), F.struct(*columns).alias("row"))
    sizes = source_sizes(rows.select("id", "source", "words"))
    most, least = sizes.agg(F.max("words"), F.min("words")).first()
    anywhere = F.xxhash64(F.lit(seed), "row.doc_id", "row.source") / 2.0**64 + 0.5
    wordless = rows.where("words = 0").select("row", anywhere.alias("position"))
    if most is None:
        return wordless.select("row.*", "position")
    exponent = 1.0 if most == least else 1 - min(1.0, log(max_repeats) / log(most / least))
    # The budget that reads the largest source once.
    largest, norm = sizes.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    drawn = draw(rows.where("words > 0"), sizes, exponent, norm * most / largest**exponent, seed, keep=["row"])
    return drawn.select("row", "position").union(wordless).select("row.*", "position")
