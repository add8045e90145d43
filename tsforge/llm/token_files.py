"""Token ids as Arrow stream files of equal-length sequences.

Each range of document ids is one pair of files in a shared folder. The
sequence file holds batches of fixed-size lists, ids and a mask that is false on
the padding behind the last id, uncompressed, so a memory map gives any sequence
without a copy. The document file says where each document's ids lie.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsforge.llm.encoder import encoder
from tsforge.session import ensure_importable, materialize

BATCH_SEQUENCES = 256
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])


def _sequence_batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Whole sequences from ids; the last one is padded with zeros."""
    rows = -(-len(ids) // length)
    full = np.zeros(rows * length, dtype=ids.dtype)
    full[:len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(full), length),
         pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], ["ids", "mask"])


def _write(folder: str, tokenizer: str, end_id: int, length: int):
    def run(batches):
        words = encoder(tokenizer)
        kind = np.dtype("<u2" if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # another attempt of the task writes files of its own; only those returned count
        name = f"{root}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        schema = _sequence_batch(np.zeros(0, kind), length).schema
        total, docs, held = 0, 0, np.zeros(0, dtype=kind)
        with store.open_output_stream(f"{name}.sequences.arrows") as a, store.open_output_stream(
                f"{name}.documents.arrows") as b, pa.ipc.new_stream(a, schema) as sequences, pa.ipc.new_stream(
                b, DOCUMENTS) as documents:
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    ids, ends = words.encode(part.column(1), end_id)
                    sizes = np.diff(ends, prepend=0)
                    documents.write_batch(pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(total + ends - sizes), pa.array(sizes)], schema=DOCUMENTS))
                    total, docs = total + len(ids), docs + len(ends)
                    held = np.concatenate([held, ids.astype(kind)])
                    while len(held) >= BATCH_SEQUENCES * length:
                        sequences.write_batch(_sequence_batch(held[:BATCH_SEQUENCES * length], length))
                        held = held[BATCH_SEQUENCES * length:]
            if len(held):
                sequences.write_batch(_sequence_batch(held, length))
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([name.removeprefix(root + "/")]),
             pa.array([docs], pa.int64()), pa.array([total], pa.int64())], ["part", "name", "n_docs", "n_tokens"])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, length: int = 2048) -> DataFrame:
    """Encode all documents into ``folder`` in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; every document ends with ``end_id``,
    which is all there is of a null or empty text. ``folder`` must be a URI that
    all workers reach. Returns the files in order: ``(name, n_docs, n_tokens,
    start)``, ``start`` being the number of ids in earlier files. No documents
    make files without sequences.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = materialize(docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
                        .mapInArrow(_write(folder, tokenizer, end_id, length),
                                    "part int, name string, n_docs long, n_tokens long"))
    before, rows = 0, []
    for row in files.orderBy("part").toLocalIterator():
        rows.append((row.name, row.n_docs, row.n_tokens, before))
        before += row.n_tokens
    return spark.createDataFrame(rows, "name string, n_docs long, n_tokens long, start long")


def read_documents(folder: str, name: str) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """``(doc_id, first, ids)`` of every document of a file pair, the ids as views of the mapped sequences."""
    store, root = fs.FileSystem.from_uri(folder)
    opened = pa.memory_map if isinstance(store, fs.LocalFileSystem) else store.open_input_file
    with opened(f"{root}/{name}.sequences.arrows") as a, opened(f"{root}/{name}.documents.arrows") as b:
        sequences, held, low = iter(pa.ipc.open_stream(a)), np.zeros(0, dtype="<u2"), 0
        for batch in pa.ipc.open_stream(b):
            for doc, first, size in zip(*(c.to_pylist() for c in batch.columns)):
                ids = []
                while size:
                    if first >= low + len(held):
                        low += len(held)
                        held = next(sequences).column(0).flatten().to_numpy()
                        continue
                    ids.append(held[first - low:first - low + size])
                    first, size = first + len(ids[-1]), size - len(ids[-1])
                yield doc, first - sum(map(len, ids)), ids


def read_sequences(folder: str, name: str, numbers: Sequence[int]) -> list[np.ndarray]:
    """Sequences of a file by their number from 0, without the padding that their mask marks.

    Batches have a known number of sequences, so only those asked for are looked at. In a local
    folder the file is mapped and the ids are views of it.
    """
    store, root = fs.FileSystem.from_uri(folder)
    opened = pa.memory_map if isinstance(store, fs.LocalFileSystem) else store.open_input_file
    with opened(f"{root}/{name}.sequences.arrows") as file:
        batches = list(pa.ipc.open_stream(file))
    found = []
    for number in numbers:
        row = batches[number // BATCH_SEQUENCES].slice(number % BATCH_SEQUENCES, 1)
        ids, mask = (row.column(c).flatten() for c in ("ids", "mask"))
        found.append(ids.to_numpy()[:mask.true_count])
    return found


def _digest(folder: str):
    def run(batches):
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc, first, ids in read_documents(folder, name):
                    crc = 0
                    for part in ids:
                        crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                    rows.append((doc, start + first, sum(map(len, ids)), crc))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def token_file_digests(files: DataFrame, folder: str) -> DataFrame:
    """Read token files back: ``(doc_id, start, n_tokens, ids_crc32)`` of every document."""
    parts = max(1, files.count())
    return files.select("name", "start").repartitionByRange(parts, F.col("start"), F.col("name")).mapInArrow(
        _digest(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")
