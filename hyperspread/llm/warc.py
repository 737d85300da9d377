"""Web archives as WARC files, and a fixity audit that finds damaged records by hash trees.

An archive is a folder of WARC files, each with a bounded number of records. The audit hashes every
record's bytes, then ranges of record ids. Two replicas are compared from the top: only below hashes
that differ are the next ones looked at. Records are matched by id, so a lost or damaged one leaves the
others as they are, and replicas may divide their records into files differently.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyperspread.session import cut_lineage

RECORDS_PER_FILE = 1_024
CHILDREN = 16
LEVELS = 4  # the top hashes cover 16^3 ids each
BREAK = "\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(rb"\r\n\r\n(?=WARC/1\.[01]\r\n)")


def record_text(page_id: Column, url: Column, html: Column, date: str) -> Column:
    """A WARC resource record without its closing line breaks."""
    body = F.coalesce(html, F.lit(""))
    lines = [
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]+", " ")),
        F.lit(f"WARC-Date: {date}"),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK), body)


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as WARC files of at most ``RECORDS_PER_FILE`` records, wherever Spark can write.

    Null fields are written empty, a null page_id as "none"; other columns are ignored.
    """
    records = pages.select(record_text(F.col("page_id"), F.col("url"), F.col("html"), date).alias("value"))
    write_records(records, path)


def write_records(records: DataFrame, path: str) -> None:
    """Write a gzip-compressed archive of ``records(value)``, the text of each without its closing line breaks."""
    records.write.option("compression", "gzip").option("lineSep", BREAK).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _whole_number(digits: bytes) -> int | None:
    number = int(digits) if re.fullmatch(rb"-?[0-9]{1,19}", digits) else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def _unpacked(data: bytes) -> bytes:
    """The content of a file that may be compressed, in one piece or record by record; up to where it is damaged."""
    parts = []
    while data.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(wbits=31)
        try:
            for lo in range(0, len(data), 1 << 16):
                parts.append(member.decompress(data[lo : lo + (1 << 16)]))
                if member.eof:
                    break
        except zlib.error:
            break
        if not member.eof:
            break
        data = member.unused_data + data[lo + (1 << 16) :]
    return b"".join(parts) if parts else data


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            data = _unpacked(content.as_buffer().to_pybytes())
            rows, at = [], 0
            while at < len(data):
                body = data.find(b"\r\n\r\n", at) + 4
                head = dict(line.split(b": ", 1) for line in data[at:body].split(b"\r\n")[1:] if b": " in line)
                length = _whole_number(head.get(b"Content-Length", b""))
                end = -1 if length is None or length < 0 or body < 4 else body + length + 4
                closed = data[max(end - 4, 0) : max(end, 0)] == b"\r\n\r\n" and (end == len(data) or _VERSION.match(data, end))
                if not _VERSION.match(data, at) or not closed:
                    following = _NEXT.search(data, at + 1)  # unreadable: up to the next record
                    end = following.end() if following else len(data)
                name = head.get(b"WARC-Record-ID", b"").removeprefix(b"<urn:page:").removesuffix(b">")
                rows.append((path.rsplit("/", 1)[-1], len(rows), at, _whole_number(name), data[at:end]))
                at = end
            for lo in range(0, len(rows), 256):
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows[lo : lo + 256]), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "number", "offset", "page_id", "record"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: file, number in it, byte offset, page_id and the record's bytes.

    Files of WARC 1.0 and 1.1 are read, compressed with gzip or not; offsets count uncompressed bytes. Of a damaged
    compressed file, the records before the damage are read.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse, "file string, number long, offset long, page_id long, record binary")


def hash_tree(records: DataFrame) -> DataFrame:
    """The hashes of ``records(file, offset, page_id, record)``, level 0, and of ranges of 16, 256 and 4,096 ids.

    A record's node is its page_id, or a hash of its bytes if it has none. Above, a node's hash is that of its
    children's hashes, in order.
    """
    level = records.select(
        F.lit(0).alias("level"), F.coalesce("page_id", F.xxhash64("record")).alias("node"), F.sha2("record", 256).alias("hash"),
        "page_id", "file", "offset", (F.col("offset") + F.octet_length("record")).alias("end"),
    )
    level = cut_lineage(level, "record-hashes")
    tree = level
    for height in range(1, LEVELS):
        children = F.transform(F.sort_array(F.collect_list(F.struct("node", "hash"))), lambda c: c["hash"])
        level = level.groupBy(_parent().alias("node")).agg(F.sha2(F.array_join(children, ""), 256).alias("hash"))
        level = level.select(F.lit(height).alias("level"), "node", "hash")
        tree = tree.unionByName(level, allowMissingColumns=True)
    return cut_lineage(tree, "hash-tree")


def _parent() -> Column:
    return F.expr(f"shiftright(node, {CHILDREN.bit_length() - 1})")


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records in which two replicas' trees differ: page_id, file, offset, end and ``problem``.

    ``problem`` is "changed", "missing" (from ``theirs``) or "added"; the place is that in ``ours``, for added
    records that in ``theirs``. A changed record without a readable id counts as one missing and one added.
    Equal replicas give no rows.
    """
    parents: DataFrame | None = None
    for height in reversed(range(LEVELS)):
        a, b = (t.where(F.col("level") == height).drop("level") for t in (ours, theirs))
        if parents is not None:
            a, b = (t.withColumn("parent", _parent()).join(parents, "parent", "left_semi").drop("parent") for t in (a, b))
        if height:
            pairs = a.alias("a").join(b.alias("b"), "node", "full_outer")
            parents = pairs.where(~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(F.col("node").alias("parent"))
    # Several records may have one id. Equal ones are matched first, the rest in their order.
    copy = F.row_number().over(Window.partitionBy("node", "hash").orderBy("file", "offset"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("file", "offset"))
    a, b = a.withColumn("copy", copy), b.withColumn("copy", copy)
    same = ["node", "hash", "copy"]
    left, right = (x.join(y.select(same), same, "left_anti").withColumn("place", place) for x, y in ((a, b), (b, a)))
    pairs = left.alias("a").join(right.alias("b"), ["node", "place"], "full_outer")
    problem = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "added").otherwise("changed")
    ours_first = [F.when(F.col("a.hash").isNull(), F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in ("page_id", "file", "offset", "end")]
    return pairs.select(*ours_first, problem.alias("problem"))
