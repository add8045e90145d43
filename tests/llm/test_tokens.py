import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tsforge.llm import encoder as enc
from tsforge.llm import packing, token_files

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def odd_texts():
    rng = random.Random(1)
    signs = list("aB1é漢'.$") + [" ", " ", "\n", "\t", "\r", " ", " ", "\x1c", "\x85", "'s", "'LL", "̈", "Σ",
                               "\U0001f600", "<|endoftext|>", "<|startoftext|>", "\ufeff", "\u3000", "\u2003", "\u200b", "İ", enc.MARK, "word", "Word"]
    texts = ["", " ", "\n", "a", " a", "\na", "a\n", "a  b", "a   b", "a\n b", "a \nb", "a\n\nb", "x " * 5000, "é" * 9000]
    return texts + ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 25))) for _ in range(4000)]


def assert_ids_equal_plain_ones(words, name, texts):
    plain = Tokenizer.from_file(enc.tokenizer_file(name))
    ids, ends = words.encode(pa.array([*texts, None]), 7)
    start = 0
    for text, end in zip([*texts, ""], ends.tolist(), strict=True):
        assert ids[start:end].tolist() == [*plain.encode(text, add_special_tokens=False).ids, 7], repr(text)
        start = end


@pytest.mark.parametrize("name", FILES)
def test_cached_ids_equal_whole_text_ids(name, monkeypatch):
    words, texts = enc.WordEncoder(enc.tokenizer_file(name)), odd_texts()
    assert_ids_equal_plain_ones(words, name, texts)
    assert_ids_equal_plain_ones(words, name, texts[::-1])
    monkeypatch.setattr(enc, "REMEMBERED", 300)
    monkeypatch.setattr("tsforge.llm.words.CHUNK_BYTES", 400)
    assert_ids_equal_plain_ones(words, name, texts)


def test_words_that_share_a_hash_are_told_apart(monkeypatch):
    real = enc.byte_hashes
    monkeypatch.setattr(enc, "byte_hashes", lambda *args: real(*args) % np.uint64(50))
    monkeypatch.setattr("tsforge.llm.words.CHUNK_BYTES", 2000)
    assert_ids_equal_plain_ones(enc.WordEncoder(enc.tokenizer_file(FILES[1])), FILES[1], odd_texts()[:1500])


def test_remembered_words_are_not_copied_as_they_grow():
    words = enc.WordEncoder(enc.tokenizer_file(FILES[0]))
    stores = [words.hashes, words.bytes, words.ids, words.byte_ends, words.id_ends]
    before = [store.all for store in stores]
    assert_ids_equal_plain_ones(words, FILES[0], [" ".join(f"madeup{i}x{k}" for k in range(100)) for i in range(200)])
    assert words.hashes.size >= 20_000 and all(store.all is values for store, values in zip(stores, before, strict=True))


def full_ids(name, text, end):
    plain = Tokenizer.from_file(enc.tokenizer_file(name))
    return np.array(plain.encode(text or "", add_special_tokens=False).ids + [end], dtype="<u4")


def made_up_documents():
    rng = random.Random(3)
    texts = [None, "", " \n"] + [" ".join(rng.choice(["ab", "cat", "house", "über"]) for _ in range(rng.choice([3, 30, 90])))
                                 for _ in range(150)] + ["long text " * 900]
    return [(i * 3, t) for i, t in enumerate(texts)]


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, text string, length int, rank int").repartition(3)
    got = packing.pack_documents(docs, enc.tokenizer_file(FILES[0]), capacity=64).collect()
    ids = {i: full_ids(FILES[0], t, 1) for i, t in rows}
    for row in got:
        part = ids[row.doc_id][row.start:row.start + row.length]
        assert (len(part), zlib.crc32(part.tobytes()), row.start) == (row.length, row.ids_crc32, 64 * row.piece)
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    places = {}
    for row in got:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= best_fit_decreasing([r.length for r in got], 64)


def test_plan_places_every_piece_once():
    rng = random.Random(6)
    for _ in range(300):
        capacity = rng.choice([1, 2, 3, 7, 30, 100])
        counts = {rng.randrange(1, capacity + 1): rng.randrange(1, 40) for _ in range(rng.randrange(0, 25))}
        plan = packing.plan_packing(counts, capacity)
        lengths = [n for n, c in counts.items() for _ in range(c)]
        assert plan.sequences <= best_fit_decreasing(lengths, capacity)
        used = [[] for _ in range(plan.sequences)]
        entries = sorted(plan.entries)
        for i, (length, rank, sequence, offset) in enumerate(entries):
            stop = entries[i + 1][1] if i + 1 < len(entries) and entries[i + 1][0] == length else counts[length]
            for k in range(stop - rank):
                used[sequence + k].append((offset, length))
        assert sum(map(len, used)) == sum(counts.values())
        for held in used:
            assert held and all(a + n == b for (a, n), (b, _) in zip(sorted(held), sorted(held)[1:] + [(sum(n for _, n in held), 0)]))
            assert sum(n for _, n in held) <= capacity


def test_token_files_give_the_ids_back(spark, tmp_path):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, name string").repartition(5)
    folder = tmp_path.as_uri()
    files = token_files.write_token_files(docs, folder, enc.tokenizer_file(FILES[1]), length=32)
    want, start = [], 0
    for i, t in rows:
        ids = full_ids(FILES[1], t, 2)
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.token_file_digests(files, folder).collect()) == want


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, enc.tokenizer_file(FILES[0])).count() == 0
    files = token_files.write_token_files(docs, tmp_path.as_uri(), enc.tokenizer_file(FILES[1]))
    assert token_files.token_file_digests(files, tmp_path.as_uri()).count() == 0


def test_sequences_are_opened_by_number(spark, tmp_path):
    docs, length = made_up_documents(), 4
    folder = f"file://{tmp_path}/tokens"
    table = spark.createDataFrame(docs, "doc_id long, text string")
    files = token_files.write_token_files(table, folder, enc.tokenizer_file(FILES[1]), length=length).collect()
    ids = np.concatenate([full_ids(FILES[1], t, 2) for _, t in docs])
    for file in files:
        count = -(-file.n_tokens // length)
        asked = [count - 1, 0, count // 2] if count else []
        for number, found in zip(asked, token_files.read_sequences(folder, file.name, asked), strict=True):
            start = file.start + number * length
            assert found.tolist() == ids[start:min(start + length, file.start + file.n_tokens)].tolist()
            assert not found.flags.owndata
    assert max(-(-f.n_tokens // length) for f in files) > token_files.BATCH_SEQUENCES
