"""Quality rules: does a text look like other texts of its language?

Two histograms of a document, its characters by class and its most common
words, are compared with those of the document's language by the
Jensen-Shannon distance (0 for equal shares, 1 for nothing in common). A text
that is far from its language in either is not prose: rows of symbols, lists
without sentences, capitals throughout. Counting rules for length and
repetition come first. Everything is DataFrame functions, so no Python runs.

The references come from all documents. A character class counts with its
median share over the documents of the language, which junk in fewer than half
of them can't move far. Only languages that hold a thousandth of the documents
get a reference, so there are at most a thousand, whatever the number of
documents; texts in other languages, short texts and documents without a
language are judged by the counting rules alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.sources.store import materialize

#: What separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Character classes, each counted among what the ones before it left over.
CLASSES = {
    "lower": r"\p{Ll}+",
    "space": SPACE + "+",
    "upper": r"\p{Lu}+",
    "stops": r"[.,;:!?'\"()\-]+",
    "digit": r"\p{Nd}+",
    "symbol": r"\p{Punct}+",
}
SHARES = [*CLASSES, "rest"]


@dataclass(frozen=True)
class Rules:
    min_words: int = 50
    #: Percentage of the words that may lie in repeated three-word windows.
    max_repeated: int = 50
    #: Texts below these lengths are not compared: their histograms say little.
    min_chars: int = 200
    min_common_base: int = 40
    #: Words of a language's histogram; all others share one bin.
    common_words: int = 32
    max_char_distance: float = 0.18
    max_word_distance: float = 0.45
    #: Least share of all documents for a language to have a reference.
    min_language_share: float = 0.001


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads
    it inside another array function."""
    return F.get(F.transform(F.array(value), use), 0)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a three-word window that occurs more than
    once. Windows are compared by a 64-bit hash, within one text only. Equal
    ones become neighbours by sorting; a window adds the words that the
    repeated window before it did not cover."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(places):
        return F.aggregate(
            F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
            F.lit(0),
            lambda total, more: total + more,
        )

    def places(ordered):
        def twice(x, i):
            before = F.when(i > 0, F.get(ordered, i - 1)["window"])
            after = F.get(ordered, i + 1)["window"]
            return F.coalesce(x["window"] == before, F.lit(False)) | F.coalesce(x["window"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["at"]))

    def count(found):
        ordered = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
        # Most texts repeat nothing, which needs no sorting.
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(let(ordered, places), covered))

    return let(windows, count)


def counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the counts that the first rules need."""
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    rows = rows.select(*keep, "_text", words_of(F.col("_text")).alias("_words"))
    return rows.select(
        *keep,
        "_text",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", SPACE + "+", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS + "+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        let(F.col("_words"), repeated_words).cast("long").alias("n_repeat_words"),
    )


def class_shares(text: Column) -> Column:
    """The share of every character class, in the order of SHARES; null for
    an empty text."""

    def shares(left: Column, found: list[Column], patterns: list[str]) -> Column:
        if not patterns:
            parts = F.array(*found, F.length(left))
            return F.transform(parts, lambda n: F.try_divide(n.cast("double"), F.length(text).cast("double")))
        rest = F.regexp_replace(left, patterns[0], "")
        return let(rest, lambda less: shares(less, [*found, F.length(left) - F.length(less)], patterns[1:]))

    return F.when(F.length(text) > 0, shares(text, [], list(CLASSES.values())))


def references(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per language that holds enough documents: its class shares and
    its most common words with their shares among all words."""
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("lang").alias("_lang"), "text")
    classes = rows.select("_lang", class_shares(F.col("text")).alias("s")).groupBy("_lang").agg(
        F.count("*").alias("_docs"),
        F.array(*[F.percentile_approx(F.get("s", i), 0.5, 1000) for i in range(len(SHARES))]).alias("_classes"),
    )
    total = Window.partitionBy()  # one row per language
    classes = classes.withColumn("_all", F.sum("_docs").over(total)).where(
        F.col("_docs") >= F.lit(rules.min_language_share) * F.col("_all")
    )
    words = rows.select("_lang", F.explode(plain_words(F.col("text"))).alias("word"))
    vocabulary = materialize(words.groupBy("_lang", "word").agg(F.count("*").alias("n")))
    sizes = vocabulary.groupBy("_lang").agg(F.sum("n").alias("_size"))
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(F.desc("n"), "word"))
    common = vocabulary.withColumn("_rank", rank).where(F.col("_rank") <= rules.common_words)
    common = common.groupBy("_lang").agg(F.sort_array(F.collect_list(F.struct("n", "word")), asc=False).alias("_top"))
    return classes.join(common, "_lang").join(sizes, "_lang").select(
        "_lang",
        "_classes",
        F.transform("_top", lambda x: x["word"]).alias("_common"),
        F.transform("_top", lambda x: x["n"] / F.col("_size")).alias("_usual"),
    )


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, scaled to a sum of 1
    each: the root of the divergence in bits."""

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    def half(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    def part(x: Column, y: Column) -> Column:
        return (half(x, (x + y) / 2) + half(y, (x + y) / 2)) / 2

    def scaled(x: Column) -> Column:
        return let(total(x), lambda s: F.transform(x, lambda v: v / s))

    return F.sqrt(F.greatest(total(F.zip_with(scaled(p), scaled(q), part)), F.lit(0.0)))


def with_rest(shares: Column) -> Column:
    """Shares and, last, what they leave of 1."""
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))))


def judged(docs: DataFrame, keep: list[str] = ("doc_id",), rules: Rules = Rules()) -> DataFrame:
    """Every document with its counts, its distances and whether to keep it.

    Columns: ``keep``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, char_distance and word_distance (null
    where a text isn't compared). A null text counts as empty and fails, as
    every text of fewer than ``min_words`` words does. Repeated rows are judged
    alike. Columns of ``docs`` other than text, lang and ``keep`` aren't read.
    """
    keep = list(keep)
    own = [f"_keep{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(o) for c, o in zip(keep, own)], "text", "lang")
    known = F.broadcast(references(docs, rules))
    measured = counts(rows.withColumn("_of", F.col("lang")), [*own, "_of"]).join(known, F.col("_of") == F.col("_lang"), "left")
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated * F.col("n_words")
    )
    chars = F.when(
        (F.length("_text") >= rules.min_chars) & F.col("_classes").isNotNull() & ~failed,
        let(class_shares(F.col("_text")), lambda p: distance(p, F.col("_classes"))),
    )

    def word_distance(words: Column) -> Column:
        found = F.transform(F.col("_common"), lambda c: (F.size(words) - F.size(F.array_remove(words, c))) / F.size(words))
        return F.when(
            F.size(words) >= rules.min_common_base, let(with_rest(found), lambda p: distance(p, with_rest(F.col("_usual"))))
        )

    words = F.when(F.col("_common").isNotNull() & ~failed, let(plain_words(F.col("_text")), word_distance))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    out = measured.select(
        *own, *base, failed.alias("base_failed"), chars.alias("char_distance"), words.alias("word_distance")
    )
    near = (F.coalesce("char_distance", F.lit(0.0)) <= rules.max_char_distance) & (
        F.coalesce("word_distance", F.lit(0.0)) <= rules.max_word_distance
    )
    return out.select(
        *[F.col(o).alias(c) for c, o in zip(keep, own)],
        *base,
        "base_failed",
        (~F.col("base_failed") & near).alias("kept"),
        "char_distance",
        "word_distance",
    )
