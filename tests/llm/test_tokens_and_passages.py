"""Token ids and counts against the public libraries, and benchmark passages against brute force."""

from __future__ import annotations

import os
import re

import pytest

from starloom.llm.decontamination import find_contamination
from starloom.llm.subwords import decode_tokens, encode_texts
from starloom.llm.token_counts import count_tokens

ODD = [None, "", " ", "  two  spaces ", "It's the dog's, I'll say\r\n\n\tso", "ñandú über 漢字 🙂 é", "a" * 3000,
       "<|endoftext|>in<|endoftext|>", "12345 6 7.89", "\x1c\x85  x", "x\x00y", "​﻿", "the the the",
       "--------====", " the\n the", "Ω" * 50 + " " * 90, "don'T 'S 's"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD + ODD)], "doc_id long, text string, row string")


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in count_tokens(docs, path).collect():
        text = row.text or ""
        assert (row.tokens.n_bytes, row.tokens.n_tokens) == (
            len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), repr(text[:40])


def test_subwords_equal_the_library_and_decode(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    encoded = encode_texts(docs, path)
    for row in encoded.collect():
        assert row.encoded.tokens == library.encode(row.text or ""), repr((row.text or "")[:40])
        assert row.encoded.restored
    again = decode_tokens(encoded.select("text", "encoded.tokens"), path).collect()
    assert all(r.decoded.text == (r.text or "") for r in again)


def test_contamination_equals_brute_force(spark):
    words = [f"w{i}" for i in range(200)]
    items = [("a", " ".join(words[:20])), ("b", "Short, item!"), ("c", None), ("d", "..."), (None, " ".join(words[50:63])),
             ("a", " ".join(words[100:115]))]
    texts = [" ".join(words), "a short ITEM here", "shortitem", " - ".join(words[3:16]), " ".join(words[3:15]), None, "", "!!",
             " ".join(words[10:30] + words[105:120])]

    def split(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())

    expected = []
    for text in texts:
        found, hit, names = split(text), set(), set()
        for name, item in items:
            parts = split(item)
            for i in range(max(1, len(parts) - 12) if parts else 0):
                window = parts[i:i + 13]
                for at in range(len(found) - len(window) + 1):
                    if found[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names |= {name} - {None}
        expected.append((len(found), len(hit), sorted(names)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = {r.doc_id: r.contamination for r in find_contamination(docs, benchmark).collect()}
    assert [(r.n_words, r.n_hit, sorted(r["items"])) for _, r in sorted(rows.items())] == expected
    assert all(r.contamination.n_hit == 0 for r in find_contamination(docs, benchmark.where("false")).collect())


def test_empty_tables(spark, docs):
    none, folder = docs.where("false"), os.environ["TOKENIZER_DIR"]
    assert count_tokens(none, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert encode_texts(none, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
    items = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    assert find_contamination(none, items).count() == 0
    assert {r.contamination.n_hit for r in find_contamination(docs, items.where("false")).collect()} == {0}


def test_long_texts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    # Made up for the test: texts longer than the parts in which runs and tokens are looked up.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [" ".join(f"word{i % 977}  x{i}" for i in range(30_000)), " " * 200_000 + "end", "no spaces here " + "ab" * 2_000]
    library = SentencePieceProcessor(model_file=path)
    for row in encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), path).collect():
        assert row.encoded.tokens == library.encode(row.text) and row.encoded.restored
