"""Spelling groups against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random

from starloom.llm.spelling_variants import count_words, group_spellings, letter_runs, near_words


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 5 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), form[w] and words[form[w]]) for w, n in words.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    dice = random.Random(7)
    words = {}
    for _ in range(60):
        base = "".join(dice.choice("abcéß") for _ in range(dice.randint(6, 11)))
        for _ in range(12):
            at, letter = dice.randrange(len(base)), dice.choice("abcéßz")
            changed = dice.choice([base, base[:at] + base[at + 1:], base[:at] + letter + base[at:],
                                   base[:at] + letter + base[at + 1:], base[:at] + base[at:][::-1]])
            words[changed] = 5 ** dice.randint(1, 6) + dice.randint(0, 2)
    words |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 625, "aaaaaaaaaa": 3125, "aaaaaaaaaaa": 15625,
              "abababab": 5, "babababa": 500, "bababab": 30}
    found = [tuple(r) for r in group_spellings(spark.createDataFrame(list(words.items()), "word string, n long")).collect()]
    assert len(found) == len(words)
    assert set(found) == expected(words)


def test_words_are_counted_as_written(spark):
    docs = spark.createDataFrame(
        [(1, "Éclair ÉCLAIR eclairs\neclairs2eclairs", "x"), (2, None, "x"), (3, "", "x"), (4, "Eclairs eclairS short " * 2, "x")],
        "doc_id long, text string, word string")
    words = letter_runs(docs).withColumnRenamed("run", "word")
    assert {r.word: r["count"] for r in words.groupBy("word").count().collect()} == {
        "Éclair": 2, "eclairs": 7, "short": 2}
    assert [tuple(r) for r in count_words(words).collect()] == [("eclairs", 7)]
    assert group_spellings(count_words(words).where("n > 99")).collect() == []


def test_word_pairs_are_not_broadcast(spark, tmp_path):
    # A stored table of words looks small, but each word has many rows in the join.
    spark.createDataFrame([("letters", 5), ("letterz", 6)], "word string, n long").write.parquet(f"{tmp_path}/words")
    pairs = near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert pairs.count() == 2
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
