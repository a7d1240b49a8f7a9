"""Repeated strings, passages and near-duplicates against brute force on small texts."""

from __future__ import annotations

import random
import re

import pytest

from starloom.llm import near_duplicates
from starloom.llm.chunk_dedup import remove_repeated_passages
from starloom.llm.near_duplicates import connected_components, group_near_duplicates
from starloom.llm.suffix_dedup import LENGTH, remove_repeated_strings


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, edited copies, shared passages, and odd ones."""
    rng = random.Random(3)
    passage, base = prose(rng, 60), prose(rng, 120)
    texts = [base, base, base.upper(), None, "", "  \n\t", "ab" * 400, "x", "one two three", "One  TWO three",
             f"{prose(rng, 30)} {passage} {prose(rng, 20)}", f"{passage} {prose(rng, 9)} {passage}", passage[3:]]
    for _ in range(12):
        words = base.split()
        for place in rng.sample(range(len(words)), rng.randint(1, 12)):
            words[place] = prose(rng, 1)
        texts.append(" ".join(words))
    return [(i * 3 + 1, text, "kept") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)


def test_repeated_strings_equal_brute_force(docs, rows):
    seen, expected = set(), {}
    for key, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            if data[i:i + LENGTH] in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(data[i:i + LENGTH])
        left = bytes(b for b, g in zip(data, gone) if not g)
        expected[key] = (left, len(data), sum(gone), len(re.findall(b"\1+", gone)))
    found = remove_repeated_strings(docs, carry=["doc_id", "id"]).collect()
    assert {r.doc_id: (bytes(r.deduplicated.remaining), *r.deduplicated[1:]) for r in found} == expected
    assert {r.id for r in found} == {"kept"}


def test_repeated_passages_keep_first_appearances(docs, rows):
    found = {r.doc_id: r.deduplicated for r in remove_repeated_passages(docs, carry=["doc_id"]).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    assert found[4].text == "" and found[4].n_spans == 1
    assert found[10].text == "" and found[10].n_bytes == 0                  # NULL
    shared = rows[11][1].split()[0:40]
    later = found[rows[11][0]]
    assert later.n_removed > 500 and later.n_spans == 2 and " ".join(shared) not in later.text
    for key, text, _ in rows:
        assert len(found[key].text.encode()) == found[key].n_bytes - found[key].n_removed


def near_duplicate_groups(rows, words: int) -> dict:
    """Brute force: size of the shingle set, smallest key of the group, and whether that is its own."""
    sets = {}
    for key, text, _ in rows:
        found = re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())     # only A-Z
        sets[key] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key], group[key] == key) for key in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(docs, rows, words):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(docs, words=words).collect()}
    assert found == near_duplicate_groups(rows, words)


@pytest.mark.parametrize("task_shingles", [near_duplicates.TASK_SHINGLES, 6000])
def test_many_edited_copies_some_too_far_apart(spark, monkeypatch, task_shingles):
    """Texts made up for the test; with the smaller limit their group is split into blocks."""
    rng = random.Random(5)
    base, rows = prose(rng, 150).split(), []
    for key in range(150):
        words = list(base)
        for place in rng.sample(range(len(words)), rng.randint(4, 16)):
            words[place] = prose(rng, 1)
        rows.append((key, " ".join(words), ""))
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", task_shingles)
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, id string"), words=2)
    expected = near_duplicate_groups(rows, 2)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected
    assert 1 < sum(kept for _, _, kept in expected.values()) < 150


def test_connected_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_empty_tables(docs):
    none = docs.where("false")
    assert remove_repeated_strings(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
    assert group_near_duplicates(none).count() == 0
