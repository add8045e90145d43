"""Exact copies of documents, found through an extendible-hash index.

A text is indexed by the SHA-256 digest of its normalised form, so the index
files hold 60 bytes a document and no text moves. A key that alone fills much of
a bucket gets a bucket of its own, as no split would relieve it; beyond the
capacity it is laid out in pages with an owner each, whose findings are added
up. The leading bits of all other digests pick a slot of the directory, which
doubles until no bucket is overfull. Buckets are written to the shared folder,
and the owner task of each follows the chain of every hash key and compares
digest bytes.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.llm.group_join import join_groups
from tsforge.session import checkpoint_root, ensure_importable, materialize

BUCKET_ENTRIES = 1 << 16
#: A key with more than this part of a bucket's entries gets its own. Smaller ones even out after a few doublings.
FREQUENT_SHARE = 8
BLANKS = " \t\n\x0b\x0c\r"


def text_digest() -> Column:
    """Digest of the text without blanks, as lower-case hexadecimal digits."""
    return F.sha2(F.translate(F.coalesce("text", F.lit("")), BLANKS, "").cast("binary"), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, digest, key)``: the digest of the text without blanks and its first 63 bits."""
    length = F.length(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", length.alias("n_chars"), F.unhex(text_digest()).alias("digest")).withColumn(
        "key", F.shiftrightunsigned(F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long"), 1))


def _slot(depth: int):
    return F.shiftright("key", 63 - depth)


def build_directory(spark: SparkSession, entries: DataFrame, capacity: int) -> tuple[DataFrame, int, DataFrame]:
    """Frequent keys with their own slots, depth of the directory for the other keys, and all slots.

    A slot has a bucket and that bucket's number of pages. Own slots have
    negative numbers.
    """
    frequent = entries.groupBy("key").count().where(F.col("count") > capacity // FREQUENT_SHARE).collect()
    own = spark.createDataFrame([(r["key"], -1 - i) for i, r in enumerate(frequent)], "key long, own long")
    buckets = [(-1 - i, -1 - i, i, math.ceil(r["count"] / capacity)) for i, r in enumerate(frequent)]
    others = entries.join(F.broadcast(own), "key", "left_anti")
    depth = max(0, math.ceil(math.log2(max(1, (entries.count() - sum(r["count"] for r in frequent)) / capacity))))
    while True:
        slots = {r["slot"]: r["count"] for r in others.groupBy(_slot(depth).alias("slot")).count().toLocalIterator()}
        if max(slots.values(), default=0) <= capacity:
            break
        depth += 1
    open_ = [(0, 1 << depth)]
    filled = np.array(sorted(slots), dtype=np.int64)
    total = np.concatenate(([0], np.cumsum([slots[s] for s in filled.tolist()], dtype=np.int64)))
    while open_:
        first, stop = open_.pop()
        a, b = np.searchsorted(filled, [first, stop])
        if total[b] - total[a] <= capacity:
            buckets.append((first, stop - 1, len(buckets), 1))
        else:
            middle = (first + stop) // 2
            open_ += [(first, middle), (middle, stop)]
    table = spark.createDataFrame(buckets, "first long, last long, bucket int, pages int")
    return own, depth, table.select(F.explode(F.sequence("first", "last")).alias("slot"), "bucket", "pages")


def _resolve(table: pa.Table) -> pa.Table:
    """Of every distinct digest of a bucket page: the longest original, then smallest id, and the number of copies."""
    digest = np.frombuffer(b"".join(table["digest"].to_pylist()), dtype=">u8").reshape(-1, 4)
    chars, ids = table["n_chars"].to_numpy(), table["doc_id"].to_numpy()
    order = np.lexsort((ids, -chars, digest[:, 3], digest[:, 2], digest[:, 1], digest[:, 0]))
    digest = digest[order]
    first = np.flatnonzero(np.concatenate(([True], (digest[1:] != digest[:-1]).any(axis=1))))
    return pa.table({"digest": table["digest"].take(pa.array(order[first])),
                     "n_chars": pa.array(chars[order[first]], pa.int32()), "keep_id": pa.array(ids[order[first]], pa.int64()),
                     "copies": pa.array(np.diff(np.append(first, len(order))), pa.int64())})


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Say for every document which of its exact copies stays.

    ``docs`` needs ``doc_id`` and ``text``. Texts are equal if they are the same
    without spaces, tabs and line breaks; a null text counts as empty, so all
    null, empty and blank texts are copies of each other. The longest original
    stays, then the smallest ``doc_id``. Returns ``(doc_id, keep_id,
    group_size, kept, text_sha256)``, a row for each row of ``docs`` whose
    ``doc_id`` is not null.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    entries = materialize(text_digests(docs.where("doc_id is not null")))
    own, depth, directory = build_directory(spark, entries, BUCKET_ENTRIES)
    index = f"{checkpoint_root(spark)}/tsforge/hash-index-{uuid.uuid4().hex}"
    (entries.join(F.broadcast(own), "key", "left").withColumn("slot", F.coalesce("own", _slot(depth)))
     .join(F.broadcast(directory), "slot")
     .withColumn("page", F.expr("pmod(hash(doc_id), pages)")).repartition("bucket", "page")
     .select("bucket", "page", "digest", "n_chars", "doc_id").write.parquet(index))
    found = spark.read.parquet(index).groupBy("bucket", "page").applyInArrow(
        _resolve, "digest binary, n_chars int, keep_id long, copies long")
    groups = materialize(found.groupBy("digest").agg(
        F.max(F.struct("n_chars", (-F.col("keep_id")).alias("id"))).alias("best"), F.sum("copies").alias("group_size")))
    return join_groups(entries, groups, "digest", "group_size").select(
        "doc_id", (-F.col("best.id")).alias("keep_id"), "group_size",
        (F.col("doc_id") == -F.col("best.id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and one row of each group of equal texts, the longest original of the smallest ``doc_id``.

    Rows that share an id are told apart by their texts. Rows without an id stay.
    """
    found = materialize(exact_duplicate_groups(docs).select("doc_id", F.col("text_sha256").alias("digest"), "kept"))
    rows = docs.select("doc_id", text_digest().alias("digest"), F.struct(*docs.columns).alias("row"))
    left = rows.join(found.where("not kept"), ["doc_id", "digest"], "left_anti")
    again = found.where("kept").groupBy("doc_id", "digest").count().where("count > 1").drop("count")
    if not again.isEmpty():  # several rows have both the id and the text that stay
        order = Window.partitionBy("doc_id", "digest").orderBy(F.desc(F.length("row.text")), "row.text")
        one = rows.join(again, ["doc_id", "digest"]).withColumn("rank", F.row_number().over(order)).where("rank = 1").drop("rank")
        left = left.join(again, ["doc_id", "digest"], "left_anti").unionByName(one)
    return left.select(*(F.col("row")[c].alias(c) for c in docs.columns))
