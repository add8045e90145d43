"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared by size band. Two linked sets of a band differ in at most
``k`` shingles, so after hashing the shingle domain into more than ``k``
partitions they agree on some partitions entirely. Each set therefore emits one
signature per filled partition (of all subsets of partitions that could be
enumerated, single ones need the fewest signatures at this threshold), and
linked sets share some. How many they must share at least is known too, so a set
only needs its rarest signatures, and texts that merely quote a common passage
or fill in the same template do not meet.

Sets that share signatures form candidate clusters. A cluster is cut into
blocks of bounded size, and each block is compared within itself and with the
cluster's hub, one set that all its blocks receive. In a group of near copies
that links everything, at a cost that grows with the group and not with its
square. Only sets that stay apart from their hub then meet the other blocks.
A spanning forest of the links leaves each task, and the true components
follow from those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsforge.llm.components import connected_components
from tsforge.llm.group_join import join_groups
from tsforge.llm.remembered import forget
from tsforge.llm.words import NOT_BLANK, mix, word_chunks
from tsforge.session import ensure_importable, materialize

#: Growth of set sizes from one band to the next, and partitions per difference allowed.
BAND_GROWTH, SPREAD = 1.25, 1.25
#: Bands that allow fewer differences use every shingle as a signature of its own.
FEW_DIFFERENCES = 40
#: Sets from which on a signature counts as common.
COMMON = 10_000
#: Cells, as a power of two, of the bitmap that tells which texts are needed again.
FILTER_BITS = 23
#: Size of a block of a cluster, in shingles; every set counts as ``SET_COST`` more.
BLOCK_SIZE, SET_COST = 1 << 17, 128


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, sorted.

    A text with fewer words than ``size`` has its whole word sequence as its
    only shingle; a text without words, or null, has none.
    """
    for words in word_chunks(texts, NOT_BLANK, lower=True):
        at, runs = words.runs(size)
        bounds = np.searchsorted(at, words.bounds)
        for i in range(len(bounds) - 1):
            if bounds[i + 1] > bounds[i]:
                yield np.unique(runs[bounds[i]:bounds[i + 1]])
            else:
                few = words.hashes[words.bounds[i]:words.bounds[i + 1]]
                total = np.uint64(0)
                for h in few:
                    total = mix(np.array([total + np.uint64(1)]) * np.uint64(31) ^ h)[0]
                yield np.array([total] if len(few) else [], dtype=np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set; equal sets have equal names."""
    if not len(shingles):
        return 0
    total = np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5)))
    return int(mix(np.array([total], dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def signatures(shingles: np.ndarray, threshold: Fraction) -> list[tuple[int, int, np.ndarray]]:
    """``(band, shared signatures needed, signatures)`` of a set for each band it belongs to.

    A set belongs to the band of its own size and to the one below if it may
    link with a smaller set there. Above ``FEW_DIFFERENCES`` two linked sets
    could miss each other only if their differences touched every filled
    partition, which is less likely than a collision of two hashes.
    """
    size, found = len(shingles), []
    band = int(math.log(size) / math.log(BAND_GROWTH))
    while BAND_GROWTH ** (band + 1) <= size:
        band += 1
    while BAND_GROWTH ** band > size:
        band -= 1
    for b in (band, band - 1, band - 2):
        top = BAND_GROWTH ** (b + 1)
        if b < 0 or size * threshold > top:
            break
        differences = int((1 - threshold) / (1 + threshold) * Fraction(top) * (1 + 1 / threshold))
        if differences < FEW_DIFFERENCES:
            found.append((b, math.ceil(threshold * size), mix(shingles + np.uint64(b))))
            continue
        parts = math.ceil(SPREAD * (differences + 1))
        part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        content = np.zeros(parts, dtype=np.uint64)
        np.add.at(content, part, mix(shingles))
        filled = np.flatnonzero(content)
        needed = len(filled) - differences
        found.append((b, max(1, needed), mix(content[filled] + np.uint64(b << 32) + filled.astype(np.uint64))))
    return found


def _describe(size: int):
    def run(batches):
        forget()
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([set_id(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64())], ["doc_id", "text_hash", "set_id", "n_shingles"])
    return run


def _emit(size: int, threshold: Fraction):
    def run(batches):
        seen: set[int] = set()  # copies within this input split add nothing
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sigs, members, bands, needs = [np.zeros(0, np.uint64)], [], [], []
                for shingles in shingle_sets(batch.column(0).slice(start, 500), size):
                    name = set_id(shingles)
                    if not len(shingles) or name in seen:
                        continue
                    seen.add(name)
                    for band, need, found in signatures(shingles, threshold):
                        sigs.append(found)
                        members.append(np.full(len(found), name, np.int64))
                        bands.append(np.full(len(found), band << 24 | min(need, (1 << 24) - 1), np.int32))
                if members:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(sigs).view(np.int64)), pa.array(np.concatenate(members)),
                         pa.array(np.concatenate(bands))], ["sig", "set_id", "band"])
    return run


def _shared_only(batches):
    """Of rows sorted by signature and set, keep one per set where several sets share the signature.

    ``often`` is the number of sets that share it, or ``COMMON`` if they are more. No more
    than so many rows are held back, so a signature may be shared by any number of sets.
    """
    held, flowing = [np.zeros(0, k) for k in (np.int64, np.int64, np.int32)], False
    for batch in chain(batches, [None]):
        rows = held if batch is None else [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
        if not len(rows[0]):
            continue
        sig, name, _ = rows
        fresh = np.concatenate(([True], (sig[1:] != sig[:-1]) | (name[1:] != name[:-1])))
        rows = [c[fresh] for c in rows]
        starts = np.flatnonzero(np.concatenate(([True], rows[0][1:] != rows[0][:-1])))
        sizes = np.diff(np.append(starts, len(rows[0])))
        often = np.repeat(np.minimum(sizes, COMMON), sizes).astype(np.int32)
        if flowing:
            often[:sizes[0]] = COMMON
        shared = often > 1
        if flowing:
            shared[0] = False  # passed on before
        if batch is not None:
            flowing = bool(often[-1] == COMMON)
            if not flowing:  # the next batch may go on with the last signature
                shared[starts[-1]:] = False
            held = [c[-1 if flowing else starts[-1]:] for c in rows]
        yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in (*rows, often)], ["sig", "set_id", "band", "often"])


def rarest_signatures(shared: DataFrame) -> DataFrame:
    """``(sig, set_id)``: the signatures by which each set must meet all sets that it links with.

    Linked sets have at least the needed number n of signatures in common. In an
    order that is the same for all sets, the first common one has n - 1 others behind it in
    both. So each set can leave out its last n - 1 signatures, which are those that
    most sets share. Sets with fewer than n shared signatures link with nothing.
    """
    own = Window.partitionBy("set_id", "band")
    return shared.select(
        "sig", "set_id", F.expr("band & 16777215").alias("needed"), F.row_number().over(own.orderBy("often", "sig")).alias("rank"),
        F.count("*").over(own).alias("n")).where("rank <= n - needed + 1").select("sig", "set_id")


def _load(size: int):
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                sets = list(shingle_sets(part.column(0), size))
                rows = pa.RecordBatch.from_arrays(
                    [*part.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary())],
                    [*part.schema.names[1:], "shingles"])
                # another text under the same doc_id is not the set looked for
                asked = rows.column(0).to_numpy()
                yield rows.filter(pa.array([set_id(s) == a for s, a in zip(sets, asked)], pa.bool_()))
    return run


def linked_labels(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """For every set the index of the first set in its component of links.

    Shingles held by the same sets are counted once, with their number as weight.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(count), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(column.max() + 1, dtype=np.uint64)
    np.add.at(held, column, mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, merged, weight = np.unique(held, return_index=True, return_inverse=True, return_counts=True)
    keep = first[merged[column]] == column
    owner, column = owner[keep], merged[column[keep]]
    often = np.bincount(column, minlength=len(weight))
    common = np.zeros((count, count), dtype=np.float64)
    common[np.arange(count), np.arange(count)] = sizes
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    use = often[column] > 1
    owner, column = owner[use], column[use]
    if len(column):
        dense = np.unique(column, return_inverse=True)[1]
        step = max(64, (1 << 22) // count)
        names = np.unique(column)
        for low in range(0, len(names), step):
            a, b = np.searchsorted(dense, [low, low + step])
            block = np.zeros((count, min(step, len(names) - low)), dtype=np.float32)
            block[owner[a:b], dense[a:b] - low] = 1
            common += (block * weight[names[low:low + step]].astype(np.float32)) @ block.T
    np.fill_diagonal(common, sizes)
    union = sizes[:, None] + sizes[None, :] - common
    linked = common * threshold.denominator >= union * threshold.numerator
    labels = np.arange(count)
    while True:
        lower = np.where(linked, labels[None, :], count).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _compare(threshold: Fraction):
    def run(table: pa.Table) -> pa.Table:
        names = table["set_id"].to_numpy()
        names, order = np.unique(names, return_index=True)
        held = table["shingles"].combine_chunks()
        labels = linked_labels([np.frombuffer(held[int(i)].as_py(), np.uint64) for i in order], threshold)
        off = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table({"a": names[off], "b": names[labels[off]]})
    return run


def _block_count() -> Column:
    return F.ceil(F.sum(F.col("n") + SET_COST) / BLOCK_SIZE)


def _cell(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS)).cast("int")


def _possible(shared):
    def run(batches):
        forget()
        bits = shared.value
        for batch in batches:
            cell = batch.column(2).to_numpy()
            yield batch.select(["doc_id", "text"]).filter(pa.array((bits[cell >> 3] >> (cell & 7) & 1).astype(bool)))
    return run


def possible_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most of the rows that are not in ``members``, so that their texts need not be shuffled.

    A bitmap of fixed size marks the hashes of the members' ids. It never leaves out a member; a fuller one keeps more of the others.
    """
    cells = members.select(_cell("doc_id").alias("cell")).distinct().toArrow()["cell"].to_numpy()
    bits = np.zeros(1 << FILTER_BITS, dtype=np.uint8)
    bits[cells] = 1
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))
    return docs.withColumn("cell", _cell("doc_id")).mapInArrow(_possible(shared), docs.schema)


def _links(docs: DataFrame, members: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Links between the sets of a cluster that meet in one of their ``tasks``.

    ``(a, b)``: of every component found in a task, each set with the smallest one.
    """
    # a merge join parts the filter from the next step, so that no task needs two Python workers
    loaded = possible_members(docs, members).join(members.hint("merge"), "doc_id").select("text", "set_id", "cluster", "tasks").mapInArrow(
        _load(size), "set_id long, cluster long, tasks array<bigint>, shingles binary")
    return (loaded.select("cluster", F.explode("tasks").alias("task"), "set_id", "shingles")
            .groupBy("cluster", "task").applyInArrow(_compare(threshold), "a long, b long"))


def cluster_links(docs: DataFrame, members: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Links ``(a, b)`` that connect all linked sets of each cluster.

    ``members`` has ``set_id``, ``cluster``, the ``doc_id`` of a text with that
    set, and its size ``n``. A cluster's hub is its smallest ``set_id``.
    """
    blocks = members.groupBy("cluster").agg(_block_count().alias("blocks"), F.min("set_id").alias("hub"))
    members = members.join(blocks, "cluster").withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))
    links = materialize(_links(docs, members.withColumn(
        "tasks", F.expr("if(set_id = hub, sequence(0L, blocks - 1), array(block))")), size, threshold))
    apart = materialize(members.where("blocks > 1 and set_id <> hub").select("set_id", "hub", "cluster", "n")
                        .join(links.toDF("set_id", "hub"), ["set_id", "hub"], "left_anti"))
    if apart.isEmpty():
        return links
    # those apart are cut into parts, and every part meets every block
    parts = apart.groupBy("cluster").agg(_block_count().alias("parts"))
    apart = apart.select("set_id", F.lit(True).alias("apart"))
    members = members.join(parts, "cluster").join(apart, "set_id", "left").withColumn("tasks", F.expr("""
        array_union(transform(sequence(0L, parts - 1), p -> p * blocks + block),
                    if(apart, transform(sequence(0L, blocks - 1), b -> pmod(xxhash64(set_id, 1), parts) * blocks + b),
                       array()))"""))
    return links.union(_links(docs, members, size, threshold))


def _components(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, first)`` of each row; ``first`` is the id and text hash of the component's row that stays."""
    spark = docs.sparkSession
    ensure_importable(spark)
    exact = Fraction(str(threshold))
    docs = docs.select("doc_id", "text")
    described = materialize(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _describe(size), "doc_id long, text_hash long, set_id long, n_shingles long"))
    emitted = docs.select("text").mapInArrow(_emit(size, exact), "sig long, set_id long, band int")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = emitted.repartition(parts, "sig").sortWithinPartitions("sig", "set_id").mapInArrow(
        _shared_only, "sig long, set_id long, band int, often int")
    shared = materialize(rarest_signatures(shared))
    centres = shared.groupBy("sig").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last"))
    clusters = connected_components(
        shared.join(centres.where("centre < last"), "sig").select(F.col("set_id").alias("a"), F.col("centre").alias("b")))
    members = clusters.union(clusters.select("root", "root").distinct()).toDF("set_id", "cluster")
    filled = described.where("n_shingles > 0")
    holders = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    members = materialize(members.join(holders, "set_id"))
    joined = connected_components(cluster_links(docs, members, size, exact)).withColumnRenamed("node", "set_id")
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    sets = materialize(filled.groupBy("set_id").agg(F.min(row).alias("own"), F.count("*").alias("copies"))
                       .join(joined, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    roots = materialize(sets.groupBy("root").agg(F.min("own").alias("first"), F.count("*").alias("sets")))
    named = materialize(join_groups(sets, roots, "root", "sets").select("set_id", "copies", "first"))
    columns = ["doc_id", "text_hash", "n_shingles", "first"]
    return join_groups(filled, named, "set_id", "copies").select(*columns).unionByName(
        described.where("n_shingles = 0").withColumn("first", F.struct("doc_id", "text_hash")).select(*columns))


def near_duplicate_components(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose shingle sets reach a Jaccard similarity, and return their components.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words end
    at blanks, A-Z count as a-z, and ``size`` consecutive words are a shingle.
    Returns ``(doc_id, n_shingles, component_id)``, the component being the
    smallest ``doc_id`` reachable by links. Documents without words, and null
    texts, have no shingles and link with nothing; rows that repeat a
    ``doc_id`` are returned as often as they come. Equal sets are joined as
    one, so the number of copies does not matter.
    """
    return _components(docs, size, threshold).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, and of each component only the rows with its smallest ``doc_id``.

    Where rows of a component share that id, those of one text stay. Rows without an id stay.
    """
    gone = _components(docs, size, threshold).where(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    left = rows.join(gone.select("doc_id", "text_hash"), ["doc_id", "text_hash"], "left_anti")
    return left.select(*(F.col("row")[c].alias(c) for c in docs.columns))
