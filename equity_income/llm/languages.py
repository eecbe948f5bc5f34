"""Language identification with word-piece models that sum over all segmentations of a word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from equity_income.llm.batches import add_columns

UNDETERMINED = "und"
#: Different labelled texts of each language that are learned from, at most.
SAMPLE_PER_LANGUAGE = 1000
ROUNDS = 3
#: Longer runs of letters are learned from in stretches of this many; they are scored whole.
STRETCH = 24
#: Letters of the words that are cut into pieces at once, which bounds memory.
LETTERS_AT_ONCE = 200_000
#: Words whose scores one task remembers.
REMEMBERED = 500_000
#: More than the length of any piece.
LENGTHS = 1024
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    words = _LETTERS.findall(text.lower()) if text else []
    if all(map(str.isalpha, words)):
        return words
    # The pattern also takes signs such as fractions, which are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def in_parts(words: list[str]) -> Iterator[list[str]]:
    """Words by length, in lists that hold at most ``LETTERS_AT_ONCE`` letters when filled up to their longest word."""
    part: list[str] = []
    for word in sorted(words, key=len):
        if part and (len(part) + 1) * len(word) > LETTERS_AT_ONCE:
            yield part
            part = []
        part.append(word)
    if part:
        yield part


def read_pieces(path: str) -> dict[str, int]:
    """The pieces of a sentencepiece vocabulary that hold letters alone, numbered from 1.

    ``▁`` marks the begin of a word; number 0 is for any other character.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    pieces = sorted({p for p in found if p.lstrip("▁").isalpha() or p == "▁"})
    return {p: i + 1 for i, p in enumerate(pieces)}


def piece_finder(pieces: dict[str, int]) -> ahocorasick.Automaton:
    """An automaton that finds every piece at every place of a text; each has its number and length in one integer."""
    finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for piece, number in pieces.items():
        finder.add_word(piece, number * LENGTHS + len(piece))
    finder.make_automaton()
    return finder


class Lattice:
    """Every way to cut a list of words into pieces."""

    def __init__(self, words: list[str], finder: ahocorasick.Automaton):
        self.size, self.lengths = len(words), np.array([len(w) + 1 for w in words], np.int64)
        begins = np.cumsum(self.lengths) - self.lengths
        # Pieces hold the sign of a word's begin in first place only, so none reaches over two words.
        text = "▁" + "▁".join(words) if words else ""
        found = np.fromiter(chain.from_iterable(finder.iter(text)) if len(finder) else (), np.int64).reshape(-1, 2)
        end, (piece, length) = found[:, 0] + 1, np.divmod(found[:, 1], LENGTHS)
        alone = np.ones(len(text), bool)
        alone[end[length == 1] - 1] = False
        other = np.flatnonzero(alone)
        end, piece = np.concatenate([end, other + 1]), np.concatenate([piece, np.zeros_like(other)])
        length = np.concatenate([length, np.ones_like(other)])
        word = np.searchsorted(begins, end - 1, "right") - 1
        end = end - begins[word]
        # All words that are learned from stay in memory, so their arcs take 32-bit numbers.
        arcs = np.array([word, end - length, end, piece], np.int32)
        self.by_end = self._steps(arcs, 2)
        self.by_start = self._steps(arcs, 1)[::-1]

    @staticmethod
    def _steps(arcs: np.ndarray, key: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Arcs grouped by their end or start, with the places where another word begins."""
        arcs = arcs[:, np.lexsort((arcs[0], arcs[key]))]
        cuts = np.flatnonzero(np.diff(arcs[key])) + 1
        groups = np.split(arcs, cuts, axis=1) if arcs.shape[1] else []
        return [(int(g[key][0]), g, np.flatnonzero(np.diff(g[0], prepend=-1)).astype(np.int32)) for g in groups]

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Probability of each beginning of each word, summed over its segmentations, by language."""
        a = np.zeros((self.size, int(self.lengths.max(initial=0)) + 1, p.shape[1]))
        a[:, 0] = 1
        for end, (word, start, _, piece), new in self.by_end:
            a[word[new], end] = np.add.reduceat(a[word, start] * p[piece], new)
        return a

    def totals(self, a: np.ndarray) -> np.ndarray:
        return a[np.arange(self.size), self.lengths]

    def log_totals(self, p: np.ndarray, longest_piece: int) -> np.ndarray:
        """Log probability of each word, by language.

        Only the last ``longest_piece`` places are looked back at; every few
        letters they are scaled up again, so that long words don't vanish.
        """
        a = np.zeros((self.size, int(self.lengths.max(initial=0)) + 1, p.shape[1]))
        a[:, 0] = 1
        logs = np.zeros((self.size, p.shape[1]))
        for end, (word, start, _, piece), new in self.by_end:
            a[word[new], end] = np.add.reduceat(a[word, start] * p[piece], new)
            if end % STRETCH == 0:
                going_on = np.flatnonzero(self.lengths > end)
                scale = a[going_on, end]
                a[going_on, max(0, end - longest_piece) : end + 1] /= scale[:, None]
                logs[going_on] += np.log(scale)
        return logs + np.log(self.totals(a))

    def expected(self, p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, by language, where words occur ``counts`` times."""
        a = self.forward(p)
        b = np.zeros_like(a)
        b[np.arange(self.size), self.lengths] = 1
        weight, uses = counts / self.totals(a), np.zeros_like(p)
        for start, (word, _, end, piece), new in self.by_start:
            ahead = b[word, end] * p[piece]
            used = a[word, start] * ahead * weight[word]
            for k in range(p.shape[1]):
                uses[:, k] += np.bincount(piece, used[:, k], len(p))
            b[word[new], start] = np.add.reduceat(ahead, new)
        return uses


def learn_pieces(samples: list[tuple[str, str]], pieces: dict[str, int]) -> tuple[list[str], np.ndarray]:
    """Languages, and the probability of each piece in each of them, from (language, text) by expectation maximisation."""
    languages = sorted({lang for lang, _ in samples})
    counts = {lang: Counter() for lang in languages}
    for lang, text in samples:
        counts[lang].update(w[i : i + STRETCH] for w in letter_words(text) for i in range(0, len(w), STRETCH))
    finder, parts = piece_finder(pieces), []
    for words in in_parts(list(set().union(*counts.values()))):
        parts.append((Lattice(words, finder), np.array([[counts[lang][w] for lang in languages] for w in words], float)))
    p = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
    for _ in range(ROUNDS if parts else 0):
        uses = sum(lattice.expected(p, seen) for lattice, seen in parts) + 0.01
        p = uses / uses.sum(axis=0)
    return languages, p


def smallest_hashes(texts: DataFrame, most: int) -> DataFrame:
    """The ``most`` smallest values of ``hash`` for each ``lang``, from distinct rows of both.

    Hashes are spread evenly, so those above four times the share that is
    wanted can go before a language's rows meet in one task.  That task then
    has about ``4 * most`` rows, however many texts the language has.
    """
    sizes = texts.groupBy("lang").agg(F.count("*").alias("texts"))
    share = F.col("hash") / F.lit(2.0**64) + 0.5
    few = texts.join(F.broadcast(sizes), "lang").where(share * F.col("texts") <= 4 * most)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return few.select("lang", "hash", place.alias("place")).where(F.col("place") <= most).drop("place")


def identify_language(documents: DataFrame, vocabulary: str, labelled: Column, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``lang_pred``, the likeliest language of the whole ``text``, and its probability ``score``.

    Each language has a probability for every piece of a public vocabulary, a
    sentencepiece model at the path ``vocabulary``; a word's probability is
    the sum over all ways to cut it into pieces.  The probabilities are learned
    from rows where ``labelled`` holds and ``lang`` is known, at most
    ``SAMPLE_PER_LANGUAGE`` different texts of each language; all words of them
    count, long ones in stretches of ``STRETCH`` letters.  Predictions use the
    text alone, and whole words of any length.

    A text that is null or has no letter gets ``und`` and the score 0, and so
    does every text if nothing is labelled.  Existing columns of these names
    are replaced.
    """
    known = documents.where(labelled & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("hash"))
    # Each text counts once, so a text with many copies can't fill the sample.  Its bound makes it fit a broadcast.
    chosen = smallest_hashes(known.select("lang", "hash").distinct(), SAMPLE_PER_LANGUAGE)
    sample = known.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "text")
    pieces = read_pieces(vocabulary)
    languages, p = learn_pieces([tuple(r) for r in sample.toLocalIterator()], pieces)
    model = documents.sparkSession.sparkContext.broadcast((pieces, languages, p))

    def prepare():
        pieces, languages, p = model.value
        finder, longest = piece_finder(pieces), max(map(len, pieces), default=1)
        places: dict[str, int] = {}
        scores = np.zeros((REMEMBERED, len(languages)))

        def step(texts):
            nonlocal scores
            words = [letter_words(t) for t in texts]
            new = set().union(*words).difference(places)
            if len(places) + len(new) > REMEMBERED:
                places.clear()
                new = set().union(*words)
                scores = np.zeros((max(REMEMBERED, len(new)), len(languages)))
            for part in in_parts(sorted(new)):
                begin = len(places)
                scores[begin : begin + len(part)] = Lattice(part, finder).log_totals(p, longest)
                places.update(zip(part, range(begin, begin + len(part))))
            made = {"lang_pred": [], "score": []}
            for found in words:
                if not found or not languages:
                    best, score = UNDETERMINED, 0.0
                else:
                    total = scores[np.fromiter(map(places.__getitem__, found), np.int64, len(found))].sum(axis=0)
                    at = int(total.argmax())
                    best, score = languages[at], float(1 / np.exp(total - total[at]).sum())
                made["lang_pred"].append(best)
                made["score"].append(score)
            return made

        return step

    return add_columns(documents, ["text"], prepare, "lang_pred string, score double", keep)
