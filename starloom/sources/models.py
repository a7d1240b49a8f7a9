"""Stored models: sets of tables that become visible together.

A load writes its tables into a folder of its own and then publishes one record
that names them all.  Sessions open a model through its latest record, so they
never see a half-written load or tables of two loads mixed.  A table may consist of
several parts: appending publishes a record that names one part more, without
copying the earlier ones.  One job writes a model at a time; earlier loads stay
readable until someone removes their folders.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import read_if_stored

RECORD_SCHEMA = "load int, loaded_for timestamp_ntz, tables map<string,array<string>>"


@dataclass(frozen=True)
class StoredModel:
    """One published load: its number, the time it stands for, and the parts of each table."""

    spark: SparkSession
    root: str
    load: int
    loaded_for: dt.datetime | None
    parts: dict[str, list[str]]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[posixpath.join(self.root, part) for part in self.parts[name]])


def new_part(purpose: str = "load") -> str:
    """Name of a fresh folder below a model's root; a stopped load's leftovers are never reused."""
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


def latest_load(spark: SparkSession, root: str) -> StoredModel | None:
    """The model as last published under ``root``, or None."""
    records = read_if_stored(spark, posixpath.join(root, "_loads"))
    if records is None:
        return None
    last = records.orderBy(records["load"].desc()).first()
    return last and StoredModel(spark, root, last["load"], last["loaded_for"], last["tables"])


def open_model(spark: SparkSession, root: str) -> StoredModel:
    found = latest_load(spark, root)
    if found is None:
        raise FileNotFoundError(f"no complete load under {root}")
    return found


def publish(spark: SparkSession, root: str, parts: dict[str, list[str]],
            loaded_for: dt.datetime | None = None) -> StoredModel:
    """Make ``parts`` (paths below ``root`` of every table) the model that readers open."""
    before = latest_load(spark, root)
    number = 1 if before is None else before.load + 1
    (spark.createDataFrame([(number, loaded_for, parts)], RECORD_SCHEMA).coalesce(1)
     .write.mode("append").parquet(posixpath.join(root, "_loads")))
    return StoredModel(spark, root, number, loaded_for, parts)
