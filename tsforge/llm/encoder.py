"""Token ids of whole texts, encoding each distinct word only once per worker.

Texts are cut into words on their UTF-8 buffers. A word is looked up by its hash, its
bytes are compared with those of the word found, and the ids of all words of
many texts are gathered at once.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tsforge.llm.remembered import remembered
from tsforge.llm.words import byte_hashes, text_chunks

#: Distinct words, and bytes of them, remembered by a Python worker; beyond either the memory is emptied and fills anew.
REMEMBERED, REMEMBERED_BYTES = 1_000_000, 32 << 20
#: Places of the hash table, a power of two well above the number of words.
PLACES = 1 << 21
#: Words encoded as one text, and the private-use character that stands between them as a word.
TOGETHER, MARK = 64, "\ue000"
#: Texts encoded in one call: until its ids are copied, the tokenizer's library keeps many times their size.
IN_A_CALL = 64

#: First bytes of characters that are no white space; others may be, and no word is cut off before them.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:0xF5] = True


class Growing:
    """An array that grows at its end. Up to ``room`` values it is never copied, and only filled room takes memory."""

    def __init__(self, kind: str, room: int):
        self.all, self.size = np.zeros(room, dtype=kind), 0

    def extend(self, values: np.ndarray) -> None:
        need = self.size + len(values)
        if need > len(self.all):
            self.all = np.concatenate([self.all[:self.size], np.zeros(need, dtype=self.all.dtype)])
        self.all[self.size:need] = values
        self.size = need


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + sizes[i] - 1`` of every i, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def word_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where words begin: at the beginning of a text, and at a blank before a solid character.

    A line break counts as such a blank only if it stands alone.
    """
    inner = np.zeros(len(data), dtype=bool)  # followed by a solid character of the same text
    inner[:-1] = _SOLID[data[1:]]
    filled = edges[1:] > edges[:-1]
    inner[edges[1:][filled] - 1] = False
    alone = np.zeros(len(data), dtype=bool)
    alone[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    alone[edges[:-1][filled]] = False
    begins = inner & ((data == 0x20) | (data == 0x0A) & alone)
    begins[edges[:-1][filled]] = True
    return np.flatnonzero(begins)


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never reach across a space into the next word.

    A space followed by a word starts a new token or is dropped, so a text can
    be cut there and the ids of its parts joined. Strings of special tokens
    become those tokens, as by default in the tokenizer's library.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per task
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._ids([f" {MARK}"])[0]
        self.forget()

    def forget(self) -> None:
        """Words are numbered as they come; a place holds the number of the word whose hash leads to it, or to one before it."""
        self.places = np.full(PLACES, -1, dtype=np.int32)
        self.hashes, self.byte_ends, self.id_ends = (Growing(kind, REMEMBERED + 1) for kind in ("u8", "i8", "i8"))
        self.bytes, self.ids = Growing("u1", REMEMBERED_BYTES), Growing("<u4", REMEMBERED_BYTES)
        for ends in (self.byte_ends, self.id_ends):
            ends.extend(np.zeros(1, dtype=np.int64))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for i in range(0, len(texts), IN_A_CALL)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + IN_A_CALL], add_special_tokens=False)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Encode words and return their numbers.

        Many go into one text, which costs less than a call for each, and its ids are cut at the marks.
        Words that begin with no blank, or hold the mark themselves, are encoded alone.
        """
        parts = [data[a:a + n].tobytes() for a, n in zip(starts.tolist(), sizes.tolist())]
        texts = [p.decode() for p in parts]
        inner = [i for i, t in enumerate(texts) if t[0] in " \n" and MARK not in t]
        alone = sorted(set(range(len(texts))).difference(inner))
        found: list[np.ndarray] = [self.mark] * len(texts)
        for i, ids in zip(alone, self._ids([texts[i] for i in alone])):
            found[i] = ids
        groups = [inner[i:i + TOGETHER] for i in range(0, len(inner), TOGETHER)]
        for group, ids in zip(groups, self._ids(["".join(f"{texts[i]} {MARK}" for i in g) for g in groups])):
            ends = np.flatnonzero(ids[:len(ids) - len(self.mark) + 1] == self.mark[0])
            for k in range(1, len(self.mark)):
                ends = ends[ids[ends + k] == self.mark[k]]
            start = 0
            for i, end in zip(group, ends.tolist(), strict=True):
                found[i] = ids[start:end]
                start = end + len(self.mark)
        first = self.hashes.size
        self.hashes.extend(hashes)
        for values, ends, sizes, added in ((self.bytes, self.byte_ends, map(len, parts), np.frombuffer(b"".join(parts), dtype="u1")),
                                           (self.ids, self.id_ends, map(len, found), np.concatenate(found))):
            ends.extend(values.size + np.cumsum(np.fromiter(sizes, dtype=np.int64)))
            values.extend(added)
        return np.arange(first, first + len(parts))

    def _hashed(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the word remembered under each hash, or -1."""
        number, left = np.full(len(hashes), -1), np.arange(len(hashes))
        place = (hashes % PLACES).astype(np.int64)
        while len(left):
            found = self.places[place]
            same = (found >= 0) & (self.hashes.all[found] == hashes[left])
            number[left[same]] = found[same]
            more = (found >= 0) & ~same
            left, place = left[more], (place[more] + 1) % PLACES
        return number

    def _find(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, or -1 if it is new."""
        number = self._hashed(hashes)
        place = self.byte_ends.all[number]
        number[self.byte_ends.all[number + 1] - place != sizes] = -1
        here = np.flatnonzero(number >= 0)
        same = self.bytes.all[ragged(place[here], sizes[here])] == data[ragged(starts[here], sizes[here])]
        if not same.all():
            number[here[np.searchsorted(np.cumsum(sizes[here]), np.flatnonzero(~same), side="right")]] = -1
        return number

    def _remember(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Put new words with different hashes into the next free places."""
        place = (hashes % PLACES).astype(np.int64)
        while len(numbers):
            free = self.places[place] < 0
            self.places[place[free]] = numbers[free]
            late = self.places[place] != numbers
            numbers, place = numbers[late], (place[late] + 1) % PLACES

    def _numbers(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        hashes = byte_hashes(data, starts, starts + sizes)
        number = self._find(data, starts, sizes, hashes)
        new = np.flatnonzero(number < 0)
        if self.hashes.size + len(new) > REMEMBERED or self.bytes.size > REMEMBERED_BYTES:
            self.forget()
            number[:] = -1
            new = np.arange(len(number))
        if len(new):
            _, first = np.unique(hashes[new], return_index=True)
            first = new[first]
            learned = self._learn(data, starts[first], sizes[first], hashes[first])
            fresh = self._hashed(hashes[first]) < 0
            self._remember(hashes[first[fresh]], learned[fresh])
            number[new] = self._find(data, starts[new], sizes[new], hashes[new])
            # words whose hash belongs to another word are never remembered
            odd = np.flatnonzero(number < 0)
            if len(odd):
                number[odd] = self._learn(data, starts[odd], sizes[odd], hashes[odd])
        return number

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text's ids end. Null counts as empty."""
        found, ends, total = [np.zeros(0, dtype="<u4")], [], 0
        for _, edges, data in text_chunks(texts):
            starts = word_starts(data, edges)
            number = self._numbers(data, starts, np.diff(np.append(starts, len(data))))
            place = self.id_ends.all[number]
            sizes = self.id_ends.all[number + 1] - place
            words = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, edges)]
            texts_ids = np.diff(words)
            ids = np.full(words[-1] + len(texts_ids), end_id, dtype="<u4")
            ids[ragged(words[:-1] + np.arange(len(texts_ids)), texts_ids)] = self.ids.all[ragged(place, sizes)]
            found.append(ids)
            ends.append(total + np.cumsum(texts_ids + 1))
            total += len(ids)
        return np.concatenate(found), np.concatenate([np.zeros(0, dtype=np.int64), *ends])


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return remembered(path, lambda: WordEncoder(path))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
