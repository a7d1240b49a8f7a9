"""Exact token counts under a byte-level BPE vocabulary.

Most pre-tokens are vocabulary strings that come out as a single token.  Which
ones do is proved once, before the job starts, by encoding every vocabulary
string on its own; those pre-tokens are then counted by lookup, and only the
others are merged, each distinct one about once per worker.
"""

from __future__ import annotations

import json
import os
import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.common import annotate, read_table

# The split pattern of byte-level BPE vocabularies, with white space as Unicode defines it.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same for ASCII texts, which the standard library splits faster.
ASCII_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
REMEMBERED = 400_000
GROUP_CHARS = 1 << 20       # characters of text whose new pre-tokens are merged together


class PieceCounts(dict):
    """Tokens per pre-token; strings that are not known yet are merged on first use."""

    def __init__(self, tokenizer, single: list[str]):
        super().__init__(dict.fromkeys(single, 1))
        self.tokenizer, self.single = tokenizer, single

    def __missing__(self, piece: str) -> int:
        return len(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def learn(self, pieces: set[str]) -> None:
        if len(self) + len(pieces) > REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.single, 1))
        new = list(pieces)
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[piece] = len(found.ids)


def single_token_strings(vocabulary: str) -> list[str]:
    """Vocabulary strings that are one pre-token and encode on their own as one token."""
    from tokenizers import Tokenizer

    tokenizer, split = Tokenizer.from_str(vocabulary), regex.compile(PRE_TOKEN)
    special = {x["content"] for x in json.loads(vocabulary).get("added_tokens", [])}
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if t and "�" not in t and t not in special and split.fullmatch(t)]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded) if len(e.ids) == 1 and split.findall(t) == [t]]


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", carry: list[str] | None = None,
                 name: str = "tokens") -> DataFrame:
    """Add a struct ``name`` with the length in bytes and in tokens of each text.

    Counts equal those of the tokenizers library for the same file, without
    begin or end tokens; special tokens that stand inside a text count as one.
    NULL and empty texts have no bytes and no tokens.  ``docs`` may be empty,
    repeat rows or have any further columns.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    special = [x["content"] for x in json.loads(vocabulary).get("added_tokens", [])]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, single_token_strings(vocabulary)))
    split, split_ascii = regex.compile(PRE_TOKEN), re.compile(ASCII_PRE_TOKEN, re.ASCII)
    part = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
    state: list[PieceCounts] = []

    def pieces_of(value: str) -> list[str]:
        return split_ascii.findall(value) if value.isascii() else split.findall(value)

    def work(texts: pa.Array) -> list:
        if not state:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            state.append(PieceCounts(Tokenizer.from_str(shared.value[0]), shared.value[1]))
        known, n_bytes, n_tokens, group, size = state[0], [], [], [], 0

        def flush() -> None:
            if new := {piece for piece in set().union(*[pieces for pieces, _ in group]) if piece not in known}:
                known.learn(new)
            n_tokens.extend(marks + sum(map(known.__getitem__, pieces)) for pieces, marks in group)
            group.clear()

        for value in texts:
            value = value.as_py() or ""
            n_bytes.append(len(value.encode()))
            if special and part.search(value):
                runs = part.split(value)
                group.append(([piece for run in runs for piece in pieces_of(run)], len(runs) - 1))
            else:
                group.append((pieces_of(value), 0))
            size += len(value)
            if size > GROUP_CHARS:
                flush()
                size = 0
        flush()
        return [pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())]

    fields = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return annotate(docs, text, carry, name, fields, work)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, folder, "documents"), path, carry=["doc_id"])
    return counted.select("doc_id", "tokens.*", (F.col("tokens.n_tokens") > 1024).alias("over_limit"))
