"""Spelling variants of words, found with an index of grams of variable length.

A dictionary holds the grams that are frequent among the words. A word's gram at some place begins
with three characters and grows while it is in the dictionary, so common beginnings and endings
become longer and more selective grams. Whether a gram ends depends on its own characters alone:
an edit changes only the grams that it touches.

Hence the bound for merging lists: of two grams of a word that do not overlap, a single edit affects one at
most, so every near word is on the list of one of them at least. The two with the shortest lists are
looked up, and what their lists hold together is verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.tables import lower_ascii, staged

#: Runs of these characters are words.
LETTERS = r"A-Za-zÀ-ÿ"
#: Characters of the shortest and of the longest gram, marks for the ends of a word included.
SHORTEST, LONGEST = 3, 6
#: Words have as many characters at least: with them, two grams that do not overlap always exist.
LEAST_CHARS = SHORTEST + LONGEST - 2
LEAST_TIMES = 2
#: The dictionary holds fewer grams than this, whatever the number of words, so every task can have it.
DICTIONARY = 50_000
#: A form is at least this many times as frequent as the word that it replaces.
FORM_RATIO = 10
#: Marks for the beginning and the end of a word.
BEGIN, END = "^", "$"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, word)`` for every run of letters of enough characters, with A to Z lower-cased; a null text has none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_chars},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def frequent_grams(words: DataFrame, most: int = DICTIONARY) -> dict[str, int]:
    """The grams with more than one in ``most`` of all places in the words of ``words``, and how often they occur.

    That share bounds their number, so the result may be sent to every task.
    """
    marked = F.concat(F.lit(BEGIN), "word", F.lit(END))
    places = F.sequence(F.lit(1), F.length(marked) - SHORTEST + 1)
    found = words.select(marked.alias("word"), F.explode(places).alias("at"))
    sizes = F.array(*[F.when(F.col("at") + size - 1 <= F.length("word"), F.col("word").substr(F.col("at"), F.lit(size)))
                      for size in range(SHORTEST, LONGEST + 1)])
    counts = staged(found.select(F.explode(F.array_compact(sizes)).alias("gram")).groupBy("gram").count(), "gram-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") * most > total).collect()}


def variable_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Place and text of a marked word's grams, one from each character on."""
    grams = []
    for at in range(len(word) - SHORTEST + 1):
        end = at + SHORTEST
        while end < len(word) and end - at < LONGEST and word[at:end] in frequent:
            end += 1
        grams.append((at, word[at:end]))
    return grams


def two_apart(grams: list[tuple[int, str]], frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The two grams with the shortest lists of which a single edit affects one at most."""
    taken: list[tuple[int, str]] = []
    for at, gram in sorted(grams, key=lambda g: frequent.get(g[1], 0)):
        for other, text in taken:
            if other + len(text) <= at or at + len(gram) <= other:
                return [(other, text), (at, gram)]
        taken.append((at, gram))
    raise ValueError(f"a word of fewer than {LEAST_CHARS} characters")


def index_words(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """``words`` with ``lists``, on which they stand, and ``lookups``, the lists that hold all words near them.

    A list is named by a gram, its place, and the length of the words on it. Characters before an
    edit keep their distance from the beginning, those after it keep theirs from the end.
    """
    schema = "word string, n long, lists array<string>, lookups array<string>"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, lookups = [], []
            for word in batch.column(0).to_pylist():
                size = len(word)
                grams = variable_grams(BEGIN + word + END, frequent)
                lists.append([f"{size} {at} {gram}" for at, gram in grams])
                lookups.append([f"{size + more} {place} {gram}" for at, gram in two_apart(grams, frequent)
                                for more in (-1, 0, 1) for place in {at, at + more}])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(lists, pa.list_(pa.string())), pa.array(lookups, pa.list_(pa.string()))],
                                             ["word", "n", "lists", "lookups"])

    return words.select("word", "n").mapInArrow(index, schema)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs of ``words`` (word, n) that differ by one edit, in both directions."""
    indexed = staged(index_words(words, frequent_grams(words)), "word-grams")
    lists = indexed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("lists").alias("list"))
    lookups = indexed.select("word", "n", F.explode("lookups").alias("list"))
    return lookups.join(lists, "list").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms`` (word, form) from each word ends.

    Every round doubles the steps taken at once. A form is more frequent than its word, so there are no circles.
    """
    now = staged(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        more = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = now.join(more, "root", "left")
        following = staged(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-forms")
        if following.where("moved").isEmpty():
            return following.select("word", "root")
        now = following.select("word", "root")


def spelling_variants(words: DataFrame, least_chars: int = LEAST_CHARS, least_times: int = LEAST_TIMES,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Group the spellings in ``words``, one row per occurrence of a ``word``.

    Returns each distinct word of at least ``least_chars`` characters and ``least_times`` occurrences with ``n``, its
    occurrences; ``n_near``, the words that differ by one inserted, deleted or replaced character;
    ``form``, the most frequent of those (the first by code points among equals) if it is ``ratio``
    times as frequent, with ``form_n``; and ``root``, the end of the chain of forms. Null words count
    for nothing; other columns are ignored. ``least_chars`` cannot be below 7.
    """
    if least_chars < LEAST_CHARS:
        raise ValueError(f"words need {LEAST_CHARS} characters at least")
    counted = staged(words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= least_times), "words")
    near = near_words(counted).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    accepted = -F.col("best.n") >= ratio * F.col("n")
    found = staged(near.select("word", "n_near", F.when(accepted, F.col("best.word")).alias("form"),
                               F.when(accepted, -F.col("best.n")).alias("form_n")), "near-words")
    roots = last_forms(found.where("form is not null"))
    return counted.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
