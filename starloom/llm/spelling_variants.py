"""Spelling variants: words one letter apart, grouped under their most frequent form.

Words that differ by one inserted, deleted or replaced letter have letter multisets that,
as binary vectors, differ in two places at most.  So if the letters are dealt to three
parts, the multisets agree in all letters of at least one part: these letters are an exact
signature, and near words always share one.  The edit also leaves two of a word's three
stretches as they are; these join the signature, so common letters don't make large
buckets.  Buckets are an equi-join, and every pair is verified where it is found: only
near words leave the join, once each.

Results for odd rows: NULL words are left out; words are told apart exactly; an empty table
gives no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import Scratch, read_table

MIN_LETTERS = 6
MIN_COUNT = 5               # occurrences of a word that is looked at
FORM_RATIO = 5              # a form is at least this many times as frequent as its variant
PARTS = 3                   # of the letters; one more than the places in which near multisets differ

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters of the texts, A-Z in lower case, beside its doc_id."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTERS})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn(
        "run", F.translate("run", UPPER, LOWER))


def count_words(words: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` that is long and frequent enough."""
    return (words.where(F.char_length("word") >= MIN_LETTERS).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT))


def letter_signatures(word: str) -> Column:
    """For each part of the letters, those of ``word`` that belong to it, in order, as a hash."""
    letters = F.array_sort(F.split(word, ""))

    def signature(part: int) -> Column:
        kept = F.filter(letters, lambda letter: F.pmod(F.xxhash64(letter), F.lit(PARTS)) == part)
        return F.xxhash64(F.array_join(kept, ""))

    return F.array(*[signature(part) for part in range(PARTS)])


def stretches(word: str, length: Column) -> Column:
    """What an edit in the last, the first or the middle third leaves of words of ``length`` letters or one more."""
    text, size = F.col(word), F.char_length(word)
    first = F.floor(length / 3).cast("int")
    second = length - first
    start, one = text.substr(F.lit(1), first), F.lit(1)
    return F.array(F.xxhash64(text.substr(one, second)), F.xxhash64(text.substr(size - second + one, second)),
                   F.xxhash64(start, text.substr(size - first + one, first)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one letter apart: word, n, near, near_n; each pair in both directions.

    A pair may share several keys; it counts for the first signature and the first
    stretches that it shares, which both words tell from what they carry.
    """
    size = F.char_length("word")
    shorter = F.explode(F.array(size, size - 1)).alias("shorter")
    signed = words.select("word", "n", letter_signatures("word").alias("signatures"), shorter)
    placed = signed.withColumn("stretches", stretches("word", F.col("shorter")))
    keyed = placed.select("*", F.posexplode("stretches").alias("place", "stretch")).select(
        "*", F.posexplode("signatures").alias("part", "signature"))
    rows = keyed.select(F.xxhash64("shorter", "place", "stretch", "part", "signature").alias("key"),
                        "word", "n", "shorter", "place", "part", "signatures", "stretches")
    # Each word has 18 rows here, which the size estimate of the small table of words does not show.
    a, b = rows.alias("a"), rows.alias("b").hint("merge")

    def first_shared(column: str) -> Column:
        return F.array_position(F.zip_with(f"a.{column}", f"b.{column}", lambda x, y: x == y), True) - 1

    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word"))
                   & (F.least(F.char_length("a.word"), F.char_length("b.word")) == F.col("a.shorter"))
                   & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1)
                   & (first_shared("stretches") == F.col("a.place")) & (first_shared("signatures") == F.col("a.part")))
    both = F.array(*[F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"),
                              F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"))
                     for x, y in ("ab", "ba")])
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def follow_forms(links: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by its ``form``, as ``root``.

    Forms grow more frequent at every step, so there are no circles.  Each round doubles
    the steps taken: the root of a word's root becomes its own.
    """
    scratch = Scratch(links.sparkSession, "word-forms")
    roots = scratch.store("0", links.select("word", F.col("form").alias("root")))
    step = 0
    while not roots.join(roots.select(F.col("word").alias("root")).hint("merge"), "root", "left_semi").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        roots = scratch.store(str(step), roots.join(further.hint("merge"), "root", "left")
                              .select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_spellings(words: DataFrame) -> DataFrame:
    """For each ``word`` (with its count ``n``) its form, its root and how many words are near.

    The form is the most frequent near word, if it is FORM_RATIO times as frequent, else NULL.
    """
    scratch = Scratch(words.sparkSession, "spellings")
    words = scratch.store("words", words)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near")))
    near = near_words(words).groupBy("word").agg(
        F.first("n").alias("n"), F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    near = scratch.store("near", near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                                             F.when(frequent, -F.col("best.rank")).alias("form_n")))
    roots = follow_forms(near.where("form IS NOT NULL"))
    return (words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(count_words(letter_runs(read_table(spark, folder, "documents"))
                                       .withColumnRenamed("run", "word")))
