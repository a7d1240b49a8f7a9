"""Language, quality, toxicity and language-model scores: held-out accuracy and exact base values."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.common import read_table
from starloom.llm.language_id import document_languages, identify_language
from starloom.llm.language_model import document_likelihoods, row_bits, score_texts
from starloom.llm.quality import assess_quality
from starloom.llm.toxicity import build_index, document_toxicity, score_toxicity

# Made up for the test.
TEXTS = ["The cat sat on the mat\nThe cat sat on the mat\n\nno # mat", "a b c d e f a b c d e g h i j k", None, "", " \n ", "été Été <b>"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string")


def test_held_out_languages(spark, folder):
    found = document_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang", "text"), "doc_id")
    right = found.where("held_out and lang is not null and length(text) > 60").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_languages_of_odd_texts(docs):
    found = {r.doc_id: r.language for r in identify_language(docs, docs).collect()}
    assert [found[i].lang for i in range(6)] == ["en", "en", "und", "und", "und", "en"]
    nothing = identify_language(docs, docs.where("false")).collect()
    assert {r.language.lang for r in nothing} == {"und"}


def test_copies_leave_room_for_other_texts_of_a_language(spark):
    # Made up for the test: one German text is repeated far more often than the sample has places.
    german = [f"Der Hund läuft heute durch die Straße Nummer {i} und bellt laut" for i in range(20)]
    english = [f"The dog runs along street number {i} today and barks loudly" for i in range(20)]
    texts = spark.createDataFrame([(t, "de") for t in german] + [(t, "en") for t in english], "text string, lang string")
    copies = spark.range(400_000).select(F.lit("Inhalt nicht verfügbar").alias("text"), F.lit("de").alias("lang"))
    found = identify_language(texts, texts.unionByName(copies)).collect()
    assert [r.language.lang for r in found] == [r.lang for r in found]


def test_held_out_toxicity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")         # the smaller tables have few toxic texts
    found = document_toxicity(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    row = found.agg(F.avg(((F.col("toxic") == 1) == (F.col("predicted") == 1)).cast("int")), F.expr("count_if(toxic = 1 and predicted = 1)"),
                    F.expr("count_if(toxic = 1)"), F.expr("count_if(predicted = 1)")).first()
    right, caught, toxic, predicted = row
    assert right > 0.95 and caught >= 0.85 * toxic and caught >= 0.85 * predicted


def test_nearest_examples_equal_a_search_of_all(spark, folder):
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    index = build_index(docs, labels)
    vectors = np.zeros((len(index.ids), len(index.terms)), np.float32)
    for term, (examples, weights) in enumerate(index.lists):
        vectors[examples, term] = weights
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 20):
        terms = np.sort(rng.choice(len(index.terms), min(size, len(index.terms)), replace=False))
        weights = rng.random(len(terms)).astype(np.float32)
        near, cosine = index.nearest(terms, weights, 15)
        every = np.sort(vectors[:, terms] @ weights)[::-1]
        assert cosine == pytest.approx(every[:15][every[:15] > 0], rel=1e-5)
        assert vectors[near][:, terms] @ weights == pytest.approx(cosine, rel=1e-5)


def test_toxicity_without_labels(docs, spark):
    index = build_index(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.toxicity.score for r in score_toxicity(docs, index).collect()} == {0.0}


def test_quality_counts_equal_brute_force(docs):
    for row in assess_quality(docs, docs.where("doc_id = 0")).collect():
        text = row.text or ""
        words, seen, repeated = re.findall(r"[^ \t-\r]+", text), Counter(), set()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        for i, window in enumerate(windows):
            if windows.count(window) > 1:
                repeated |= set(range(i, i + 5))
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        seen.update(lines)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(seen), len(repeated))
        assert tuple(row.quality)[:5] == expected
        assert row.quality.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_language_model_base_scores(docs):
    training = docs.where("doc_id < 2")
    tokens = {i: re.findall(r"[^ \t-\r]+", (t or "").lower()) + [None] for i, t in enumerate(TEXTS)}
    counts = Counter(tokens[0] + tokens[1])
    n, kinds = sum(counts.values()), len(counts)
    for row in score_texts(docs, training).collect():
        own = tokens[row.doc_id]
        if row.doc_id == 5:                              # only A-Z are lowered
            own = ["été", "Été", "<b>", None]
        found = row.likelihood
        assert (found.n_tokens, found.n_known, found.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert found.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in own))
        assert found.score < 0


def test_language_model_weights_grow_with_the_contexts(spark):
    # Made up for the test: every word occurs once, so each token brings four new contexts.
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.concat(F.col("id"), F.lit("x"), i)))
    texts = spark.range(8000).select(words.alias("text"))
    assert 1 << row_bits(texts) >= 0.9 * 4 * 8_000_000 / 1024
    assert row_bits(texts.limit(1)) == row_bits(texts.limit(0)) == 13


def test_language_model_beats_single_token_counts_on_held_out_texts(spark, folder):
    found = document_likelihoods(spark, folder).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert found[0] > found[1] + 0.02 * found[2]


def test_empty_tables(spark, docs):
    none, labels = docs.where("false"), spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    assert identify_language(none, docs).count() == 0
    assert assess_quality(none, docs).count() == 0 and assess_quality(docs, none).count() == docs.count()
    assert score_toxicity(none, build_index(docs, labels)).count() == 0
    assert score_texts(none, docs).count() == 0 and score_texts(docs, none).count() == docs.count()
