"""Toxicity scores of texts whose writers may have disguised their words.

A disguised word is read as the output of a noisy channel: letters are replaced
by similar digits and signs, repeated, or spread out with blanks and
separators. A Viterbi search over the lattice of possible letters, under a
character language model of the whole corpus, restores the likeliest word.
Words that labelled toxic texts hold far more often than clean ones then give
the score of a restored text.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsforge.llm.remembered import forget, remembered
from tsforge.session import ensure_importable

#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
#: Costs in nats of a letter replaced, a letter repeated, a sign put in and a lookalike put in.
REPLACED, REPEATED, INSERTED, ADDED = 1.0, 0.7, 0.2, 2.0
#: Symbols of the language model: word end, a-z, and classes that other letters are hashed to.
SYMBOLS = 64
#: Labelled texts the word list is learned from, at most.
LABELLED_TEXTS = 20_000
#: A word counts as toxic from so many different places in toxic texts on.
TOXIC_PLACES = 5
#: Nats by which a listed word is likelier in a run of single letters than its letters.
LISTED = 10.0
#: Longer words also count under their first letters, so that a stem covers its inflections.
STEMS = (5, 7)
REMEMBERED = 500_000
#: Texts whose words are counted together. The counts take room in a worker until they are passed on.
COUNTED_TEXTS = 200

_ALONE = r"(?>(?:[^\w\s]|_)*+[^\W_](?:[^\w\s]|_)*+(?!\S)|\S(?!\S))"
_SPREAD = re.compile(rf"(?<!\S){_ALONE}(?:\s++{_ALONE}){{2,}}+")
_TWICE = re.compile(r"(.)\1")
_EDGES = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum()) + "…–—«»“”„¿¡"


def symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 + ord(letter) % (SYMBOLS - 27)


def _symbols(text: str) -> np.ndarray:
    """Symbols of a lower-cased text, one zero between words."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    ascii_letter = (codes >= 97) & (codes <= 122)
    found = np.where(ascii_letter, codes - 96, np.where(codes >= 0xAA, 27 + codes % (SYMBOLS - 27), 0))
    return found[np.concatenate(([True], (found[1:] > 0) | (found[:-1] > 0)))]


def _trigrams(batches):
    forget()
    counts = np.zeros(SYMBOLS ** 3, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            s = _symbols((text.as_py() or "").lower())
            if len(s) > 2:
                np.add.at(counts, (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["gram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Cost in nats of a symbol after two others, from the trigrams of all texts."""
    counts = np.full(SYMBOLS ** 3, 0.01)
    for gram, n in (docs.select("text").mapInArrow(_trigrams, "gram long, n long").groupBy("gram")
                    .agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[gram] += n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def with_stems(words: set[str]) -> set[str]:
    return words | {f"{w[:n]}-" for w in words for n in STEMS if len(w) >= n}


def letters_of(link: tuple | None) -> list:
    """What a path has read, from its beginning on; a path links back to the one it goes on from."""
    found = []
    while link:
        link, letter = link
        found.append(letter)
    return found[::-1]


class WordTree:
    """Listed words and stems as a tree of letters. Node 0 is the root; ``OFF`` has left the tree, ``HIT`` holds a listed stem."""

    OFF, HIT = -1, -2

    def __init__(self, listed: frozenset[str]):
        self.next: dict[tuple[int, str], int] = {}
        self.ends = {self.HIT}
        for word in sorted(listed, key=lambda w: (not w.endswith("-"), w)):  # stems first: nothing grows behind them
            node, stem = 0, word.endswith("-") and len(word) - 1 in STEMS
            letters = word[:-1] if stem else word
            for i, letter in enumerate(letters, 1):
                last = self.HIT if stem and i == len(letters) else len(self.next) + 1
                node = self.next.setdefault((node, letter), last)
                if node == self.HIT:
                    break
            self.ends.add(node)

    def step(self, node: int, letter: str) -> int:
        return node if node < 0 else self.next.get((node, letter), self.OFF)


@dataclass
class Restorer:
    """Restores words under a character model; remembers what it has read.

    With ``listed`` words and stems, only these are reported.
    """

    costs: np.ndarray
    listed: frozenset[str] | None = None
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)
    flat: list[float] = field(init=False, repr=False)
    tree: WordTree = field(init=False, repr=False)

    def __post_init__(self):
        self.flat = self.costs.ravel().tolist()  # single numbers are read faster from a list
        self.tree = WordTree(self.listed or frozenset())

    def decode(self, written: str) -> str:
        """The likeliest letters behind a disguised, lower-cased word."""
        paths = {(0, 0): (0.0, None)}  # the last two symbols, with the cheapest way there
        for at, sign in enumerate(written):
            paths = self._step(paths, sign, at > 0 and written[at - 1] == sign)
        return "".join(letters_of(min(((cost + self.flat[(a * SYMBOLS + b) * SYMBOLS], link) for (a, b), (cost, link) in paths.items()),
                                      key=lambda way: way[0])[1]))

    @staticmethod
    def _moves(sign: str, again: bool) -> list[tuple[str, int, float]]:
        """Letters that a sign may stand for, or none, with their symbols and costs. The sign may repeat the last one."""
        if sign.isalpha():
            moves = [(sign, 0.0)] + ([("", REPEATED)] if again else [])
        else:
            moves = [(letter, REPLACED) for letter in LOOKALIKES.get(sign, "")]
            moves.append(("", (REPEATED if again else ADDED) if sign in LOOKALIKES else INSERTED))
        return [(letter, symbol(letter) if letter else 0, cost) for letter, cost in moves]

    def _step(self, paths: dict, sign: str, again: bool) -> dict:
        """The cheapest ways after one more sign of a word."""
        flat = self.flat
        if len(paths) == 1 and not again and sign.isalpha():
            ((a, b), (cost, link)), = paths.items()
            c = symbol(sign)
            return {(b, c): (cost + flat[(a * SYMBOLS + b) * SYMBOLS + c], (link, sign))}
        coded = self._moves(sign, again)
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, link) in paths.items():
            for letter, c, extra in coded:
                key = (b, c) if letter else (a, b)
                total = cost + extra + (flat[(a * SYMBOLS + b) * SYMBOLS + c] if letter else 0.0)
                if key not in reached or total < reached[key][0]:
                    reached[key] = total, (link, letter) if letter else link
        return reached

    def divide(self, letters: list[str]) -> set[str]:
        """The likeliest words behind a run of single letters, each with the signs that touch it.

        A word may end behind any letter. Paths also keep their place in the tree of listed
        words, so that one of any length is recognised at its end.
        """
        flat, tree = self.flat, self.tree
        paths: dict[tuple[int, int, int], tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
        last = ""
        for at, signs in enumerate(letters, 1):
            for sign in signs:
                fresh, more = self._moves(sign, False), self._moves(sign, sign == last)
                reached: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}
                for (a, b, node), (cost, link) in paths.items():
                    for letter, c, extra in more if b else fresh:
                        if letter:
                            key, way = (b, c, tree.step(node, letter)), (link, letter)
                            total = cost + extra + flat[(a * SYMBOLS + b) * SYMBOLS + c]
                        else:
                            key, way, total = (a, b, node), link, cost + extra
                        if key not in reached or total < reached[key][0]:
                            reached[key] = total, way
                paths, last = reached, sign
            cost, link = min(((cost + flat[(a * SYMBOLS + b) * SYMBOLS] - LISTED * (node in tree.ends), link)
                              for (a, b, node), (cost, link) in paths.items()), key=lambda way: way[0])
            if (0, 0, 0) not in paths or cost <= paths[0, 0, 0][0]:
                paths[0, 0, 0] = cost, (link, at)  # a number marks the end of a word
        found, start, restored = set(), 0, ""
        for letter in letters_of((link, len(letters))):
            if isinstance(letter, str):
                restored += letter
            else:
                found |= {"".join(letters[start:letter]).strip(_EDGES), restored}
                start, restored = letter, ""
        return found - {""}

    def report(self, words: set[str]) -> tuple[str, ...]:
        found = with_stems(words)
        return tuple(found if self.listed is None else found & self.listed)

    def read(self, token: str) -> set[str]:
        """Words a blank-separated token may stand for: its core as written, and restored if it looks disguised."""
        core = token.strip(_EDGES)
        plain = core.isalpha() and not _TWICE.search(core)
        if plain and len(token) - len(core) < 2 and not token.startswith(tuple(LOOKALIKES)):
            return {core}
        restored = self.decode(token if any(c.isalpha() for c in token) else "")
        return {w for w in (core, restored) if w}

    def places(self, text: str | None) -> dict[str, str]:
        """The token before the first occurrence of each word, the same in all copies of a text."""
        tokens, found = (text or "").lower().split(), dict.fromkeys(self.words(text), "")
        for before, token in zip(tokens[-2::-1], tokens[:0:-1]):
            found.update(dict.fromkeys(self.known[token], before))
        return found

    def words(self, text: str | None) -> set[str]:
        """All words of a text, restored where disguised."""
        text = (text or "").lower()
        tokens = set(text.split())
        new = tokens.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = tokens
        for token in new:
            self.known[token] = self.report(self.read(token))
        found = set().union(*map(self.known.__getitem__, tokens))
        for spread in set(_SPREAD.findall(text)):
            found.update(self.report(self.divide(spread.split())))
        return found


def _restorer(model: str, costs: np.ndarray, listed: frozenset[str] | None = None) -> Restorer:
    """The worker's restorer for a model, so what one task has read serves the next."""
    return remembered(model, lambda: Restorer(costs, listed))


def _word_counts(model: str, shared):
    """Words of clean texts with their number, and words of toxic ones with the places where they stand."""
    def run(batches):
        for batch in (b.slice(at, COUNTED_TEXTS) for b in batches for at in range(0, b.num_rows, COUNTED_TEXTS)):
            restorer, toxic, clean = _restorer(model, shared.value), Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if label:
                    toxic.update(restorer.places(text).items())
                else:
                    clean.update(restorer.words(text))
            rows = [(w, p, n, 0) for (w, p), n in toxic.items()] + [(w, "", 0, n) for w, n in clean.items()]
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["word", "place", "toxic", "clean"])
    return run


def _rate(restorer: Restorer, text: str | None, weights: dict[str, float], rest: float) -> tuple[float, list[str]]:
    hits = sorted(restorer.words(text))
    clean = 1 - rest
    for word in hits:
        clean *= 1 - weights[word]
    return 1 - clean, hits


def _score(model: str, shared, shared_words):
    def run(batches):
        for batch in batches:
            restorer = _restorer(f"{model} listed", shared.value, frozenset(shared_words.value[0]))
            rated = [_rate(restorer, t, *shared_words.value) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in rated], pa.float64()),
                 pa.array([h for _, h in rated], pa.list_(pa.string()))], ["doc_id", "score", "toxic_words"])
    return run


def _clean(model: str, shared, shared_words, column: int):
    def run(batches):
        for batch in batches:
            restorer = _restorer(f"{model} listed", shared.value, frozenset(shared_words.value[0]))
            yield batch.filter(pa.array([_rate(restorer, t, *shared_words.value)[0] < 0.5
                                         for t in batch.column(column).to_pylist()], pa.bool_()))
    return run


def _fit(docs: DataFrame, labelled: DataFrame) -> tuple:
    """The character model and the toxic words, as broadcasts, behind a name for the worker's memory."""
    spark = docs.sparkSession
    ensure_importable(spark)
    docs = docs.select("doc_id", "text")
    costs = character_model(docs)
    model, shared = uuid.uuid4().hex, spark.sparkContext.broadcast(costs)
    chosen = (labelled.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))
    counts = (docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
              .mapInArrow(_word_counts(model, shared), "word string, place string, toxic long, clean long")
              .groupBy("word", "place").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.sum("clean").alias("clean")))
    weights, rest = {}, min(0.49, (chosen.agg(F.avg("toxic")).first()[0] or 0.0) / 4)
    for word, toxic, clean in counts.where(f"toxic >= {TOXIC_PLACES} and toxic > clean").toLocalIterator():
        share, n = toxic / (toxic + clean), toxic + clean
        z = 2.33
        low = (share + z * z / (2 * n) - z * math.sqrt((share * (1 - share) + z * z / (4 * n)) / n)) / (1 + z * z / n)
        if low > 0.5:
            weights[word] = min(0.99, (toxic + 1) / (n + 2))
    return model, shared, spark.sparkContext.broadcast((weights, rest))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every text of ``docs`` from 0 to 1; toxic texts have 0.5 or more.

    ``docs`` needs ``doc_id`` and ``text``, ``labelled`` needs ``doc_id`` and
    ``toxic`` (0 or 1) for some of the documents. The character model reads all
    texts; the word list is learned from at most ``LABELLED_TEXTS`` labelled
    ones, picked by a hash of their id. A word joins the list if the texts that
    hold it are toxic more often than not, also at the lower end of the 99 %
    confidence interval; toxic texts in which it first stands behind the same
    token count once, so that copies of a text are no evidence. Returns ``(doc_id, score, toxic_words)``. Null and
    empty texts, and all texts if no label is given, get the score of a text
    without toxic words, which is below 0.5.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _score(*_fit(docs, labelled)), "doc_id long, score double, toxic_words array<string>")


def without_toxic(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below 0.5."""
    return docs.mapInArrow(_clean(*_fit(docs, labelled), docs.columns.index("text")), docs.schema)
