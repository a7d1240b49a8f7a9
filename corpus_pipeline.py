"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that its predecessor kept and gives back the same
columns, but for the last, which adds the tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.chunk_dedup import remove_repeated_passages
from starloom.llm.common import broadcast_small, read_table
from starloom.llm.decontamination import contaminated, find_contamination
from starloom.llm.language_id import identify_language
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.subwords import encode_texts
from starloom.session import scratch_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus has; rejected are those like none, and those without letters."""
    found = identify_language(docs, docs, name="found_language")
    return found.where("not found_language.rejected").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that repeat an id and its text, one."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), "text", F.struct("doc_id", F.xxhash64("text")).alias("key"))
    groups = group_near_duplicates(keyed, key="key")
    rest = keyed.join(broadcast_small(groups.where("not kept").select("key").distinct()), "key", "left_anti")
    repeated = groups.where("kept").groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    if repeated.isEmpty():
        return rest.select("row.*")
    repeated = broadcast_small(repeated)
    once = rest.join(repeated, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return rest.join(repeated, "key", "left_anti").select("row.*").unionByName(once)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less the passages that came earlier."""
    found = remove_repeated_passages(docs, name="found_passages")
    text = F.when(F.col("text").isNotNull(), F.col("found_passages.text"))
    return found.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark"), name="found_items")
    return found.where(~contaminated("found_items")).select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model, name="encoded").select(*docs.columns, F.col("encoded.tokens").alias("tokens"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", uncontaminated_documents),
    ("subword encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is stored before the next begins."""
    docs = read_table(spark, folder, "documents")
    target = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
