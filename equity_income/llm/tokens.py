"""Exact token counts of whole texts and of their prefixes."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from equity_income.llm.batches import add_columns

#: Characters of text pieces whose counts one task remembers.
REMEMBERED = 12_000_000
#: White space as tokenizers see it, which leaves out the separators U+001C to U+001F.
_WHITE = "\t-\r \x85\xa0  -     　"
#: White space and the word after it: no token spans the place where white space begins.
_PIECE = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_SPACE = re.compile(f"[{_WHITE}]")
#: A plain Latin word with marks around it, none of which can change how the others are read.
_MARKS = r"[!-&(-/:-@\[-`{-~]*"
_PLAIN = re.compile(f"([{_WHITE}]*)({_MARKS})([A-Za-zÀ-ÖØ-öø-ÿ]+)({_MARKS})")
_CONTRACTIONS = frozenset(("'s", "'t", "'re", "'ve", "'m", "'ll", "'d"))
#: How byte-level BPE cuts a text before it merges bytes.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How word-level BPE cuts it; white space is left out.
WORD_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""


def load_tokenizer(definition: str):
    """The library's tokenizer for the text of a ``tokenizer.json``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_signs() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    # Visible Latin-1 characters stand for their own byte, the characters from 256 on for the others in turn.
    hidden = [b for b in range(256) if not chr(b).isprintable() or b == 0x20]
    return [chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)]


class Merges:
    """The merges of a BPE vocabulary whose ids follow their order."""

    def __init__(self, model: dict):
        vocabulary, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.made = {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs}
        self.parts = {t: pair for pair, t in self.made.items()}
        if list(self.made.values()) != sorted(self.parts):
            raise ValueError("counting tokens needs a BPE vocabulary whose ids follow the order of its merges")
        self.follows = lru_cache(1 << 20)(self._follows)
        #: Every end of a token's text, with the token if it is the whole, else -1: inside a word and at its end.
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {} if self.suffix else self.inner
        whole: set[int] = set()
        for text, t in sorted(vocabulary.items(), key=lambda item: item[1]):
            # A token that merging its own text does not give never occurs.
            if t in self.parts and not (whole.issuperset(self.parts[t]) and self._follows(*self.parts[t], t)):
                continue
            whole.add(t)
            ends = self.final if self.suffix and text.endswith(self.suffix) else self.inner
            text = text.removesuffix(self.suffix)
            for k in range(1, len(text)):
                ends.setdefault(text[k:], -1)
            ends[text] = t
        self.longest = max(map(len, [*self.inner, *self.final]))

    def _follows(self, a: int, b: int, limit: int = 1 << 60) -> bool:
        """Whether token ``b`` can stand after ``a``: no merge before ``limit`` joins their parts across the gap."""
        while self.made.get((a, b), limit) >= limit:
            # Undo the later of the merges that made the two sides; of equal ones, the right one is made last.
            if a > b and a in self.parts or b not in self.parts:
                if a not in self.parts:
                    return True
                limit, a = a, self.parts[a][1]
            else:
                limit, b = b + 1, self.parts[b][0]
        return False


    def word_steps(self, word: str, signs: list[str]) -> bytes:
        """By how much each character of a single word changes the number of tokens, as ``PrefixReader`` finds it."""
        inner, final, follows = self.inner.get, self.final.get, self.follows
        text, ends = "", []
        for c in word:
            text += signs[ord(c)] if c < "\x80" else "".join([signs[b] for b in c.encode()])
            ends.append(len(text))
        last, counts, steps, before, ends = [-1], [0], array("i"), 0, iter(ends)
        end = next(ends)
        for i in range(1, len(text) + 1):
            if i == end:
                for start in range(i - 1, -1, -1):
                    t = final(text[start:i])
                    if t >= 0 and (not start or follows(last[start], t)):
                        break
                total = counts[start] + 1
                steps.append(total - before)
                before, end = total, next(ends, 0)
            for start in range(i - 1, -1, -1):
                t = inner(text[start:i])
                if t >= 0 and (not start or follows(last[start], t)):
                    break
            last.append(t)
            counts.append(counts[start] + 1)
        return steps.tobytes()


class PrefixReader:
    """Reads a text character by character and knows the tokens of what it has read.

    The last token of a word is the only one that ends there and can follow the
    last token of the shorter prefix before it, so each count is that of a
    shorter prefix and one more.
    """

    def __init__(self, tokenizer, merges: Merges, keeps_space: bool):
        self.merges, self.keeps_space, self.signs = merges, keeps_space, byte_signs()
        cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.kind_of = lru_cache(1 << 16)(lambda c: "space" if _SPACE.match(c) else "letter" if len(cut("a" + c)) == 1 else "other" if len(cut("!" + c)) == 1 else "number")
        self.restart(0)

    def restart(self, total: int) -> None:
        """Forget all but the number of tokens so far."""
        self.total, self.kind, self.held, self.white, self.before_white = total, "", None, "", total
        self._begin(total)

    def state(self) -> tuple:
        return self.total, self.kind, self.held, self.white, self.before_white, self.before, self.tail, self.last, self.counts, len(self.last)

    def go_back(self, state: tuple) -> None:
        self.total, self.kind, self.held, self.white, self.before_white, self.before, self.tail, self.last, self.counts, size = state
        del self.last[size:], self.counts[size:]

    def _begin(self, before: int) -> None:
        """Begin a word after ``before`` tokens."""
        self.before, self.tail, self.last, self.counts = before, "", [-1], [0]

    def _token(self, ends: dict[str, int], tail: str, last: list[int], size: int) -> tuple[int, int]:
        """The last token of the word that ends with ``tail``, and its length; ``last`` has those of its first ``size`` prefixes."""
        follows = self.merges.follows
        for n in range(1, len(tail) + 1):
            t = ends.get(tail[-n:])
            if t is None:
                break
            if t >= 0 and (n == size or follows(last[size - n], t)):
                return t, n
        raise ValueError("the vocabulary lacks a byte")

    def _push(self, text: str) -> None:
        last, counts, merges, longest = self.last, self.counts, self.merges, self.merges.longest
        for byte in text.encode("utf-8"):
            self.tail = (self.tail + self.signs[byte])[-longest:]
            t, n = self._token(merges.inner, self.tail, last, len(last))
            last.append(t)
            counts.append(counts[-n] + 1)
        if merges.suffix:
            _, n = self._token(merges.final, self.tail, last, len(last) - 1)
            self.total = self.before + counts[-1 - n] + 1
        else:
            self.total = self.before + counts[-1]

    def add(self, c: str) -> None:
        """Read one more character of normalised text."""
        kind, held, self.held = self.kind_of(c), self.held, None
        if kind == "space":
            if self.keeps_space:
                self.before_white, self.white = self.total, c
                if self.kind != kind:
                    self._begin(self.total)
                self._push(c)
            self.kind = kind
            return
        if held and held[0] + c in _CONTRACTIONS:
            self._begin(held[1])
            self._push(held[0] + c)
            self.kind = ""
            return
        if self.kind == "space" and self.keeps_space:
            # The last white space character leaves its run; a space joins the word.
            self._begin(self.before_white)
            self._push(self.white)
            if self.white != " ":
                self._begin(self.total)
        elif self.kind != kind or kind == "number" and not self.keeps_space:
            self._begin(self.total)
        if c == "'" and not self.tail:
            self.held = c, self.before
        elif held and held[0] == "'" and c in "rvl":
            self.held = held[0] + c, held[1]
        self._push(c)
        self.kind = kind


class PrefixTokenizer:
    """Token counts of all prefixes under a public tokenizer, remembered for each piece of text.

    ``definition`` is the text of a ``tokenizer.json`` of byte-level BPE, or of
    word-level BPE on lower-cased text.
    """

    def __init__(self, definition: str):
        made, self.tokenizer = json.loads(definition), load_tokenizer(definition)
        cut = made["pre_tokenizer"] or {}
        steps = [cut, *cut.get("pretokenizers", [])]
        keeps_space = cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        by_word = [s.get("type") for s in steps] == ["Sequence", "Split", "ByteLevel"] and steps[1]["pattern"] == {"Regex": WORD_LEVEL_PIECES} and steps[1]["invert"] and not steps[2]["use_regex"] and not steps[2]["add_prefix_space"]
        normal = made["normalizer"] or {"type": "Sequence", "normalizers": []}
        known = {n["type"] for n in normal.get("normalizers", [normal])} <= ({"NFC", "Lowercase", "Replace"} if by_word else set())
        plain = not any(t[rule] for t in made["added_tokens"] for rule in ("single_word", "lstrip", "rstrip", "normalized"))
        if made["model"]["type"] != "BPE" or not (keeps_space or by_word) or not known or not plain:
            raise ValueError("counting tokens needs byte-level BPE, or word-level BPE on lower-cased text")
        self.reader = PrefixReader(self.tokenizer, Merges(made["model"]), keeps_space)
        self.normal = lru_cache(1 << 16)(self.tokenizer.normalizer.normalize_str if made["normalizer"] else str)
        special = sorted((re.escape(t["content"]) for t in made["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(special) or "(?!)")
        self.by_word, self.known, self.words, self.remembered = by_word, {}, {"": b""}, 0

    def _read(self, text: str, counts: list[int]) -> None:
        """Read on, adding the count after each character.  Characters that may become one are read anew with each that joins them."""
        reader, start = self.reader, 0
        joins = not text.isascii() and not unicodedata.is_normalized("NFC", text)
        while start < len(text):
            end = start + 1
            while joins and end < len(text) and (unicodedata.category(text[end])[0] == "M" or "ᅠ" <= text[end] <= "ᇿ"):
                end += 1
            before = reader.state() if end > start + 1 else None
            for k in range(start + 1, end + 1):
                if k > start + 1:
                    reader.go_back(before)
                for c in self.normal(text[start:k]):
                    reader.add(c)
                counts.append(reader.total)
            start = end

    def steps(self, piece: str) -> bytes:
        """By how much each character of a piece changes the number of tokens."""
        if self.by_word and (m := _PLAIN.fullmatch(piece)) and not self.special.search(piece):
            parts = m[2], m[3].lower(), m[4]
            for word in parts:
                if word not in self.words:
                    self.words[word] = self.reader.merges.word_steps(word, self.reader.signs)
            return bytes(4 * len(m[1])) + b"".join([self.words[word] for word in parts])
        counts, free = [0], 0
        self.reader.restart(0)
        for m in self.special.finditer(piece):
            self._read(piece[free : m.start()], counts)
            before = counts[-1]
            self._read(piece[m.start() : m.end() - 1], counts)
            counts.append(before + 1)
            self.reader.restart(before + 1)
            free = m.end()
        self._read(piece[free:], counts)
        return np.diff(np.array(counts, "<i4")).tobytes()

    def prefix_counts(self, text: str | None) -> np.ndarray:
        """Tokens of each prefix of ``text``: entry ``i`` is for its first ``i`` characters."""
        pieces, known = _PIECE.findall(text or ""), self.known
        if self.remembered > REMEMBERED:
            known.clear()
            self.words, self.remembered = {"": b""}, 0
        for piece in set(pieces).difference(known):
            known[piece] = self.steps(piece)
            self.remembered += len(piece)
        counts = np.zeros(len(text or "") + 1, np.int64)
        np.cumsum(np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<i4"), out=counts[1:])
        return counts


@lru_cache(1)
def prefix_tokenizer(definition: str) -> PrefixTokenizer:
    """One for all tasks of a Python process."""
    return PrefixTokenizer(definition)


class ByteTokenizer:
    """Token ids of a byte-level BPE tokenizer whose ids follow the order of its merges.

    Such a ``tokenizer.json`` is fully described by the rank of each byte
    string, so ``tiktoken`` gives the same ids in a fraction of the time.
    """

    def __init__(self, definition: str):
        import tiktoken

        made = json.loads(definition)
        vocabulary, special = made["model"]["vocab"], {t["content"]: t["id"] for t in made["added_tokens"]}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in made["model"]["merges"]]
        if made["normalizer"] or made["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(set(merged)):
            raise ValueError("packing needs a byte-level BPE tokenizer whose ids follow the order of its merges")
        byte_of = {sign: b for b, sign in enumerate(byte_signs())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.definition = definition

    def ids(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit numbers."""
        try:
            return self.encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # a run of more than a million white space characters is too long for its pattern
            return np.array(load_tokenizer(self.definition).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def read_definition(path: str) -> str:
    """The text of a ``tokenizer.json``, read where the job is planned."""
    return Path(path).read_text(encoding="utf-8")


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048, store_prefixes: bool = False, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` of their ``text``.

    Counts run through the text character by character, each built on that of a
    shorter prefix, so every prefix has its exact count; ``fitting_chars`` is
    the length of the longest prefix with at most ``limit`` tokens.  With
    ``store_prefixes``, ``prefix_tokens`` holds the count of every prefix, as
    little-endian unsigned 32-bit numbers from the empty one on, and answers
    any later question about truncation.

    ``tokenizer`` is the path of a ``tokenizer.json``.  Its special tokens are
    not added; their strings inside a text are read as the library does.  A
    null text counts as empty.  Existing columns of these names are replaced.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def prepare():
        tool = prefix_tokenizer(definition.value)

        def step(texts):
            made = {"n_bytes": [len((t or "").encode()) for t in texts], "n_tokens": [], "over_limit": [], "fitting_chars": []}
            if store_prefixes:
                made["prefix_tokens"] = []
            for text in texts:
                counts = tool.prefix_counts(text)
                total = int(counts[-1])
                made["n_tokens"].append(total)
                made["over_limit"].append(total > limit)
                made["fitting_chars"].append(len(counts) - 1 if total <= limit else int(np.flatnonzero(counts <= limit)[-1]))
                if store_prefixes:
                    made["prefix_tokens"].append(counts.astype("<u4").tobytes())
            return made

        return step

    return add_columns(documents, ["text"], prepare, "n_bytes long, n_tokens long, over_limit boolean, fitting_chars long" + ", prefix_tokens binary" * store_prefixes, keep)
