"""Benchmark decontamination: find and remove passages of test items in training documents."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from equity_income.llm.batches import add_columns, alnum_words, text_apart, text_back
from equity_income.session import ensure_checkpoint_dir

WINDOW = 10
#: Characters of benchmark text that are searched at once, about: they bound what is broadcast.
BLOCK_CHARS = 20_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _keys(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key of the ``length`` word numbers from each start."""
    key = np.zeros(len(starts), np.uint64)
    for k in range(length):
        key = (key ^ ids[starts + k].astype(np.uint64)) * _MIX
        key ^= key >> np.uint64(29)
    return key


class WindowIndex:
    """All windows of the benchmark items, as places in one row of word numbers, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.names = [item for item, _ in items]
        texts = [
            np.fromiter((self.numbers.setdefault(w, len(self.numbers)) for w in words), np.int32, len(words))
            for words in (alnum_words(text) for _, text in items)
        ]
        self.ids = np.concatenate([np.zeros(0, np.int32), *texts])
        counts = np.array([len(t) for t in texts], np.int64)
        lengths, begins = np.minimum(counts, window), np.cumsum(counts) - counts
        self.tables = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            mine = np.flatnonzero(lengths == length)
            windows = counts[mine] - length + 1
            owner = np.repeat(mine, windows)
            starts = np.arange(len(owner)) + np.repeat(begins[mine] - (np.cumsum(windows) - windows), windows)
            keys = _keys(self.ids, starts, length)
            order = np.argsort(keys, kind="stable")
            keys, starts, owner = keys[order], starts[order], owner[order]
            # Equal windows are one, with the items of all of them.
            fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
            for k in range(length):
                fresh[1:] |= self.ids[starts[1:] + k] != self.ids[starts[:-1] + k]
            repeated = np.concatenate([[False], ~fresh[1:] & (owner[1:] == owner[:-1])])
            first = np.flatnonzero(fresh)
            cuts = np.append(first, len(owner)) - np.concatenate([[0], np.cumsum(repeated)])[np.append(first, len(owner))]
            self.tables[length] = keys[first], starts[first], cuts, owner[~repeated].astype(np.int32)

    def find(self, text: str | None) -> tuple[int, np.ndarray, list[str]]:
        """Number of words, a flag for each hit word, and the sorted ids of the items found."""
        words = alnum_words(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        edges, items = np.zeros(len(words) + 1, np.int64), set()
        for length, (keys, places, cuts, owners) in self.tables.items():
            if len(words) < length:
                continue
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            if not len(starts):
                continue
            wanted = _keys(ids, starts, length)
            at = np.searchsorted(keys, wanted)
            # Windows of equal key stand side by side; each is compared word by word.
            while len(starts):
                inside = at < len(keys)
                starts, wanted, at = starts[inside], wanted[inside], at[inside]
                same = keys[at] == wanted
                starts, wanted, at = starts[same], wanted[same], at[same]
                hit = (ids[starts[:, None] + np.arange(length)] == self.ids[places[at][:, None] + np.arange(length)]).all(axis=1)
                np.add.at(edges, starts[hit], 1)
                np.add.at(edges, starts[hit] + length, -1)
                items.update(*(owners[cuts[i] : cuts[i + 1]].tolist() for i in np.unique(at[hit])))
                at = at + 1
        return len(words), np.cumsum(edges[:-1]) > 0, sorted({self.names[i] for i in items} - {None})


def without_hits(text: str, hit: np.ndarray) -> str:
    """``text`` without its hit words and the separators between them."""
    if not hit.any():
        return text
    word = np.fromiter((c >= "\x80" or (c.isascii() and c.isalnum()) for c in text), bool, len(text))
    begins = word & ~np.concatenate([[False], word[:-1]])
    number = np.cumsum(begins) - 1
    last = number.clip(0)
    # A separator goes when the words on both of its sides go.
    following = np.minimum(last + 1, len(hit) - 1)
    gone = np.where(word, hit[last], (number >= 0) & hit[last] & hit[following])
    return "".join(c for c, drop in zip(text, gone) if not drop)


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, clean: bool = False, keep: list[str] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` and ``item_ids`` of the benchmark passages in their ``text``.

    Words are runs of ASCII letters and digits and non-ASCII characters, in
    lower case.  A window is ``window`` words in a row of a benchmark item,
    or a whole shorter item.  A document word inside any occurrence of a
    window is hit, and ``item_ids`` names the items whose windows occur.
    With ``clean``, ``clean_text`` is the text without hit words.  ``keep`` names
    the columns to pass on, all by default.

    A null or wordless text has no words and no hits; an item without words
    is never found, and one without id marks words but is not named.

    The windows of the benchmark are sent to every task.  A benchmark of more
    than ``block_chars`` characters is dealt into blocks of about that size,
    of whole items; the documents meet one block after another, and what was
    found is stored with them in between.
    """
    session = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    kept = documents.columns if keep is None else keep
    # Longer than the name of any column, so it clashes with none.
    found = "_" * (1 + max(map(len, documents.columns)))

    def load(block: int) -> Broadcast:
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        return session.sparkContext.broadcast(WindowIndex([tuple(r) for r in some.collect()], window))

    def search(index: Broadcast, last: bool):
        def prepare():
            windows = index.value

            def step(texts, before=None):
                rows = [windows.find(t) for t in texts]
                if before:
                    rows = [(n, hit | np.unpackbits(np.frombuffer(b["hit"], np.uint8), count=n).astype(bool), sorted({*names, *b["items"]})) for (n, hit, names), b in zip(rows, before)]
                if not last:
                    return {found: [{"hit": np.packbits(hit).tobytes(), "items": names} for _, hit, names in rows]}
                made = {"n_words": [r[0] for r in rows], "n_hit": [int(r[1].sum()) for r in rows], "item_ids": [r[2] for r in rows]}
                if clean:
                    made["clean_text"] = [t and without_hits(t, r[1]) for t, r in zip(texts, rows)]
                return made

            return step

        return prepare

    inputs = ["text"]
    for block in range(blocks - 1):
        ensure_checkpoint_dir(session)
        index = load(block)
        documents = add_columns(documents, inputs, search(index, False), f"{found} struct<hit: binary, items: array<string>>").checkpoint()
        index.unpersist()
        inputs = ["text", found]
    return add_columns(documents, inputs, search(load(blocks - 1), True), "n_words long, n_hit long, item_ids array<string>" + ", clean_text string" * clean, kept)


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW) -> DataFrame:
    """``documents`` without benchmark passages: whole documents that hold one go, or with ``remove="spans"`` only the hit words."""
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    if remove == "documents":
        return find_benchmark_text(text_apart(documents), benchmark, window, keep=["text", "document"]).where("n_hit = 0").select(*text_back(documents.columns))
    return find_benchmark_text(text_apart(documents), benchmark, window, True, ["document"]).select(*text_back(documents.columns, "clean_text"))
