"""WARC archives in which equal payloads are stored once.

A record whose payload another one has too becomes a revisit: a header that refers to the
original response.  Only headers are grouped by payload digest; payloads stay where they
are, unless there are very many repeated ones.  Archives are written and read by Spark's
own text source, so files are committed as any table's and lie on any file system: a
record is a row, gzip closes a file, and a file is read by one task in order.

Records have the columns record_id (a URI), target_uri, payload_digest (SHA-256 in lower-case
hex), payload (binary; NULL for a revisit) and refers_to (record_id of the original).

Results for odd rows: a NULL payload of a page counts as empty; payloads under MIN_BYTES are
never revisits; of records that repeat both id and payload, all with the smallest id are
responses; an empty table gives no records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import Scratch, read_table
from starloom.session import materialize, scratch_dir

MIN_BYTES = 100             # of a payload that is worth a revisit
BROADCAST_GROUPS = 200_000  # rows sent to every task (about 30 MB), at most
HOT_ROWS = 100_000          # a group this large never goes to one task

START = "WARC/1.1\r\n"
END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` to ``groups``, which have one row per ``key`` and their size ``n``.

    Few groups are sent to every task.  Of many, only the large ones are, and there can't
    be many of those; rows of the others are dealt by key.
    """
    groups = materialize(groups)
    if groups.limit(BROADCAST_GROUPS + 1).count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(groups), key, "left")
    large = F.broadcast(groups.where(F.col("n") >= HOT_ROWS))
    rest = rows.join(large.select(key), key, "left_anti").join(groups, key, "left")
    return rows.join(large, key).unionByName(rest)


def deduplicate(records: DataFrame, order: str = "record_id") -> DataFrame:
    """Turn all but the first (by ``order``) of the records with equal payloads into revisits.

    Records that are revisits already follow: they refer to the original that is kept.
    """
    whole = F.col("payload").isNotNull()
    sized = ~whole | (F.octet_length("payload") >= MIN_BYTES)
    groups = (records.where(sized).groupBy("payload_digest")
              .agg(F.min(F.when(whole & F.col(order).isNotNull(), F.struct(F.col(order).alias("place"), "record_id"))).alias("original"),
                   F.count(F.lit(1)).alias("n"))
              .where("n > 1 AND original IS NOT NULL"))
    joined = join_groups(records, groups, "payload_digest")
    first = F.col("original.record_id")
    revisit = ~whole | (first.isNotNull() & ~first.eqNullSafe(F.col("record_id")))
    return joined.select(
        "record_id", F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, F.coalesce(first, F.col("refers_to"))).alias("refers_to"), "payload_digest",
        F.when(~revisit, F.col("payload")).alias("payload"))


def _field(name: str, value: Column, form: str = "{}") -> Column:
    """A header line; none for NULL.  White space and control characters of a value are left out."""
    before, after = form.split("{}")
    clean = F.regexp_replace(value, r"[\x00-\x20\x7F]", "")
    return F.coalesce(F.concat(F.lit(f"{name}: {before}"), clean, F.lit(f"{after}\r\n")), F.lit(""))


def record_text(date: dt.datetime) -> Column:
    """A whole record but for its end, under a new header of ``date``."""
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    answer = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    revisit = F.col("record_type") == "revisit"
    return F.concat(
        F.lit(START), _field("WARC-Type", F.col("record_type")), _field("WARC-Record-ID", F.col("record_id"), "<{}>"),
        F.lit(f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}\r\n"), _field("WARC-Target-URI", F.col("target_uri")),
        _field("WARC-Payload-Digest", F.col("payload_digest"), "sha256:{}"),
        _field("WARC-Refers-To", F.col("refers_to"), "<{}>"), _field("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(answer) + F.octet_length(payload)).cast("string"), F.lit(END), answer, payload)


def write_archives(records: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write ``records`` as compressed WARC files into ``folder``, which must not exist."""
    text = record_text(date or dt.datetime.now(dt.timezone.utc))
    records.select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from text that was split before each; a payload that holds the split is joined again."""
    names = [field.split()[0] for field in _RECORD.split(", ")]
    schema = pa.schema([(name, pa.binary() if name == "payload" else pa.string()) for name in names])
    held, missing = [], 0
    for batch in batches:
        found = []
        for piece in batch.column(0).to_pylist():
            if held:
                missing -= len(START) + len(piece)
            elif piece:
                head = piece.partition(END.encode())[0]
                fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n"))
                missing = len(head) + int(fields["Content-Length"]) + 2 * len(END) - len(piece)
            else:
                continue
            held.append(piece)
            if missing > 0:
                continue
            block = START.encode().join(held)[len(head) + len(END):-len(END)]
            revisit = fields["WARC-Type"] == "revisit"
            found.append({
                "record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
                "target_uri": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
                "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
                "payload": None if revisit else block.partition(END.encode())[2]})
            held = []
        yield pa.RecordBatch.from_pylist(found, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, as ``write_archives`` writes them."""
    text = spark.read.option("lineSep", START).text(folder)
    return text.select(F.col("value").cast("binary").alias("value")).mapInArrow(parse_records, _RECORD)


def with_payload_facts(records: DataFrame) -> DataFrame:
    """Size and digest of every full payload; revisits take them from their original response.

    The original's record must be among ``records``; a revisit without it has NULL there.
    """
    facts = Scratch(records.sparkSession, "archive-headers").store("headers", records.select(
        "record_id", "record_type", "target_uri", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")))
    responses, revisits = (facts.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    wanted = revisits.groupBy("refers_to").agg(F.count(F.lit(1)).alias("n"))
    originals = (responses.withColumn("refers_to", F.col("record_id")).join(wanted, "refers_to")
                 .groupBy("refers_to").agg(*[F.first(c).alias(c) for c in ("n", "payload_bytes", "payload_digest")]))
    found = join_groups(revisits.drop("payload_bytes", "payload_digest"), originals, "refers_to")
    return responses.unionByName(found.select(*facts.columns))


def page_records(pages: DataFrame) -> DataFrame:
    """A record for each page (page_id, url, html)."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    return pages.select(
        F.concat(F.lit(PAGE), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), "page_id",
        F.col("url").alias("target_uri"), payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
        F.lit(None).cast("string").alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, each payload once, and report what the archives hold for every page."""
    target = scratch_dir(spark, "web-archives")
    write_archives(deduplicate(page_records(read_table(spark, folder, "pages")), "page_id"), target)

    def page(record: str) -> Column:
        return F.substring(record, len(PAGE) + 1, 20).try_cast("long")

    return with_payload_facts(read_archives(spark, target)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
