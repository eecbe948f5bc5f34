"""Documents that share most of their word shingles, by a blocked product of the document by shingle matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F, types as T

from equity_income.llm.batches import MARKS, map_batches, mark_ids, may_be_marked, space_words
from equity_income.llm.components import connected_components
from equity_income.session import ensure_checkpoint_dir

WORDS = 5
#: Two documents link when their shared shingles are at least this share, in percent, of all their shingles.
PERCENT = 75
#: One of so many texts is read to find frequent shingles, and this many places keep how frequent they are.
#: Both only decide the order in which shingles are compared, never the result.
SAMPLED = 4
PLACES = 2**23
#: A shingle is frequent from so many sampled documents on.
FREQUENT = 3
#: Shingles that one block of the product takes, about.
BLOCK = 4_000_000
#: A shingle with more documents than this is compared by way of one of them first.
LONG_LIST = 64
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_CODE = np.dtype([("low", "<u4"), ("high", "<u2")])


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; a shorter text is one run, one without words has none."""
    found = space_words(text)
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if len(h) < words:
        h = np.concatenate([h, np.zeros(words - len(h), np.uint64)])
    runs = len(h) - words + 1
    total = h[:runs] * _MIX[0]
    for k in range(1, words):
        # Odd multipliers that differ for each place, so the order of words counts.
        total += h[k : runs + k] * (_MIX[k % 5] + np.uint64(2 * (k // 5)))
    total ^= total >> np.uint64(32)
    total *= _MIX[0]
    total ^= total >> np.uint64(29)
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def _class(codes: np.ndarray) -> int:
    """One number for a set of shingles; documents with equal sets are one class."""
    return xxhash.xxh3_64_intdigest(codes.tobytes()) - 2**63


def _sketch(codes: np.ndarray) -> bytes:
    """Which of some bits an odd number of shingles falls on.

    Two sets differ in at least as many shingles as their sketches in bits.
    There is about a bit for each shingle, so sets that share little show it.
    """
    bits = 1 << max(6, (len(codes) - 1).bit_length())
    return np.packbits(np.bincount((codes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def _sets(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class`` and ``sketch`` of each document."""

    def measure(batches):
        for rows in batches:
            sets = [shingles(t, words) for t in rows["text"]]
            yield {
                "doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets],
                "class": [_class(s) if len(s) else None for s in sets], "sketch": [_sketch(s) if len(s) else None for s in sets],
            }

    return map_batches(documents, measure, "doc_id long, n_shingles long, class long, sketch binary")


def _levels(documents: DataFrame, total: int, words: int) -> np.ndarray:
    """How frequent shingles are, as a logarithm, in one row of places for each block of them; 0 for all that are rare.

    Every block counts its shingles one by one, so rare ones stay apart from
    frequent ones however many there are.
    """
    blocks = total // (SAMPLED * BLOCK) + 8
    places = max(1, PLACES // blocks)

    def deal(batches):
        for rows in batches:
            codes = np.concatenate([shingles(t, words) for t in rows["text"]])
            block = ((codes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            parts = np.split(codes[order].astype(np.uint32), np.searchsorted(block[order], np.arange(1, blocks)))
            yield {"block": list(range(blocks)), "codes": [p.tobytes() for p in parts]}

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        codes, times = np.unique(np.concatenate([np.frombuffer(c, np.uint32) for c in rows["codes"]]), return_counts=True)
        often = times >= FREQUENT
        if often.sum() > places // 4:
            # The most frequent ones matter most, and too many would cover the places of rare ones.
            often &= times > np.partition(times, -(places // 4) - 1)[-(places // 4) - 1]
        levels = np.zeros(places, np.uint8)
        np.maximum.at(levels, codes[often] % places, np.log2(times[often]).astype(np.uint8))
        return pd.DataFrame({"block": rows["block"][:1], "levels": [levels.tobytes()]})

    # Texts are chosen by their hash, so copies are all in or all out.
    some = documents.select("text").where(F.xxhash64("text") % SAMPLED == 0)
    levels = np.zeros((blocks, places), np.uint8)
    for row in map_batches(some, deal, "block int, codes binary").groupBy("block").applyInPandas(count, "block int, levels binary").collect():
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _pack(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, then the next ones: the upper bytes of small numbers hardly differ, so they compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpack(packed: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _blocks(documents: DataFrame, levels: np.ndarray, blocks: int, words: int, percent: int) -> DataFrame:
    """The columns of the product that can decide a link, dealt into blocks.

    Every document orders its shingles alike, the frequent ones last.  Two
    sets that overlap enough then share one of their first ones: so many that
    what follows is too little for a link.
    """
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def level(codes):
        levels = shared.value
        return levels[(codes >> np.uint64(32)) % np.uint64(levels.shape[0]), codes.astype(np.uint32) % levels.shape[1]]

    def deal(batches):
        for rows in batches:
            sets = [s for s in (shingles(t, words) for t in rows["text"]) if len(s)]
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets])
            first = sizes - -(-sizes * percent // 100) + 1
            codes = np.concatenate([s[np.argsort(level(s), kind="stable")[:k]] for s, k in zip(sets, first)])
            place = np.concatenate([np.arange(k, dtype=np.uint32) for k in first])
            size, own = np.repeat(sizes.astype(np.uint32), first), np.repeat(np.array([_class(s) for s in sets]), first)
            block = ((codes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(1, blocks))
            columns = [np.split(c[order], cuts) for c in (codes.astype(np.uint32), own, size, place)]
            yield {"block": list(range(blocks))} | {
                n: [to_bytes(p) for p in parts] for n, to_bytes, parts in zip(("code", "class", "size", "place"), (np.ndarray.tobytes, np.ndarray.tobytes, _pack, _pack), columns)
            }

    return map_batches(documents.select("text"), deal, "block int, code binary, class binary, size binary, place binary").repartition(blocks, "block")


def _product(blocks: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes ``a`` < ``b`` that share a shingle and can link, with the number ``shared`` in this block and both sizes.

    A shingle of more than ``LONG_LIST`` classes gives no pairs here but its
    own rows: ``code``, and each class as ``a`` with its ``size`` and ``place``.
    """

    def multiply(batches):
        columns = (("code", np.frombuffer, "u4"), ("class", np.frombuffer, "i8"), ("size", _unpack, "u4"), ("place", _unpack, "u4"))
        parts = [[read(x, t) for x in rows[name]] for rows in batches for name, read, t in columns]
        if not parts:
            return
        code, own, size, place = (np.concatenate([p for some in parts[i::4] for p in some]) for i in range(4))
        order = np.lexsort((own, code))
        code, own, size, place = code[order], own[order], size[order].astype(np.int64), place[order].astype(np.int64)
        fresh = np.concatenate([[True], (code[1:] != code[:-1]) | (own[1:] != own[:-1])])[: len(code)]
        code, own, size, place = code[fresh], own[fresh], size[fresh], place[fresh]
        starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[: len(code)])
        lengths = np.diff(np.append(starts, len(code)))
        pairs = [np.zeros((4, 0), np.int64)]
        for length in np.unique(lengths[(lengths > 1) & (lengths <= LONG_LIST)]):
            rows = starts[lengths == length]
            left, right = np.triu_indices(length, 1)
            for i in range(0, len(rows), max(1, 2_000_000 // len(left))):
                a, b = ((rows[i : i + max(1, 2_000_000 // len(left)), None] + side).ravel() for side in (left, right))
                able = np.minimum(size[a], size[b]) * 100 >= percent * np.maximum(size[a], size[b])
                a, b = a[able], b[able]
                pairs.append(np.stack([own[a], own[b], size[a], size[b]]))
        pairs = np.concatenate(pairs, axis=1)
        a, b, size_a, size_b = pairs[:, np.lexsort(pairs[1::-1])]
        new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
        yield {"a": a[new], "b": b[new], "shared": np.diff(np.append(new, len(a))), "code": np.full(len(new), -1), "size": size_a[new], "size_b": size_b[new], "place": np.zeros(len(new), int)}
        long = np.repeat(lengths > LONG_LIST, lengths)
        yield {"a": own[long], "b": own[long], "shared": np.zeros(long.sum(), int), "code": code[long].astype(np.int64), "size": size[long], "size_b": size[long], "place": place[long]}

    return map_batches(blocks, multiply, "a long, b long, shared long, code long, size long, size_b long, place long")


def _that_can_link(product: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes whose ``shared`` shingles, added up over all blocks, leave room for a link.

    A pair can't link if what it shares among the first shingles, and all that
    follows in the set that goes on longer, is too little.  Shingles with long
    lists aren't in the sums, so the smaller number of them is added.  Most
    pairs met by chance and end here, after they were moved once.
    """
    lists = product.where("code >= 0").groupBy("a").agg(F.count("*").alias("lists"))
    after = lambda size: F.ceil(F.col(size) * percent / 100) - 1
    lacking = F.ceil(percent * (F.col("size") + F.col("size_b")) / (100 + percent)) - F.greatest(after("size"), after("size_b")) - F.col("shared")
    pairs = product.where("code < 0").select("a", "b", "size", "size_b", "shared").repartition("a").groupBy("a", "b", "size", "size_b").agg(F.sum("shared").alias("shared"))
    for side in ("a", "b"):
        pairs = pairs.join(lists.toDF(side, "lists"), side, "left").where(F.coalesce("lists", F.lit(0)) >= lacking).drop("lists")
    return pairs


def _able(pairs: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` of documents that can link by their sizes and sketches, without these."""
    kept = [f for f in pairs.schema if f.name not in ("size", "size_b", "sketch", "sketch_b")]

    def compare(batches):
        for rows in batches:
            able = []
            for i, (size, size_b, x, y) in enumerate(zip(rows["size"], rows["size_b"], rows["sketch"], rows["sketch_b"])):
                bits = 8 * min(len(x), len(y))
                x, y = int.from_bytes(x, "little"), int.from_bytes(y, "little")
                differ = x ^ y
                while differ >> bits:
                    # The longer sketch is folded to the length of the other.
                    differ = differ & ((1 << bits) - 1) ^ differ >> bits
                if differ.bit_count() * (100 + percent) <= (100 - percent) * (size + size_b):
                    able.append(i)
            yield {f.name: [rows[f.name][i] for i in able] for f in kept}

    return map_batches(pairs, compare, T.StructType(kept))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` of documents whose whole sets of shingles overlap enough."""

    def overlap(batches):
        for rows in batches:
            made = {"a": [], "b": []}
            for a, b, x, y in zip(rows["a"], rows["b"], rows["codes_a"], rows["codes_b"]):
                x, y = np.frombuffer(x, _CODE), np.frombuffer(y, _CODE)
                both = np.concatenate([x["high"].astype(np.uint64) << np.uint64(32) | x["low"], y["high"].astype(np.uint64) << np.uint64(32) | y["low"]])
                both.sort()
                if int((both[1:] == both[:-1]).sum()) * (100 + percent) >= percent * len(both):
                    made["a"].append(a)
                    made["b"].append(b)
            yield made

    one = sets.select(F.col("doc_id").alias("a"), F.col("codes").alias("codes_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("codes").alias("codes_b"))
    return map_batches(pairs.select("a", "b").join(one, "a").join(two, "b").select("a", "b", "codes_a", "codes_b"), overlap, "a long, b long")


def _candidate_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and its shingles as 6-byte ``codes``, for all documents of ``wanted`` and perhaps some more."""

    marks_of = documents.sparkSession.sparkContext.broadcast(mark_ids(wanted))

    def pick(batches):
        marks = marks_of.value
        for rows in batches:
            made = {"doc_id": [], "codes": []}
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                at = doc_id % MARKS
                if marks[at // 8] >> (at % 8) & 1:
                    codes = shingles(text, words)
                    small = np.empty(len(codes), _CODE)
                    small["low"], small["high"] = codes & np.uint64(0xFFFFFFFF), codes >> np.uint64(32) & np.uint64(0xFFFF)
                    made["doc_id"].append(doc_id)
                    made["codes"].append(small.tobytes())
            yield made

    return map_batches(documents, pick, "doc_id long, codes binary")


def similar_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document is the set of its runs of ``words`` words, in lower case; with
    fewer words the whole text is one run.  Two documents link when they share
    at least ``percent`` percent of all their shingles, and ``component_id`` is
    the smallest ``doc_id`` that links reach.  A null or wordless text has no
    shingles and no links.  Rows without ``doc_id`` are left out; repeated ones
    are copies of each other.

    The overlaps come from the product of the document by shingle matrix with
    itself, block by block of shingles.  It is cut short where sizes and counts
    rule out a link, and the pairs that remain are counted over whole sets.
    Pairs inside a component that is already known to hang together need no
    count, so large groups of near copies don't cost all their pairs.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    ensure_checkpoint_dir(documents.sparkSession)
    found = _sets(documents, words).checkpoint()
    total = found.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    levels = _levels(documents, total, words)
    # From here on, a class goes by its smallest document.
    classes = found.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"), F.first("sketch").alias("sketch")).checkpoint()
    product = _product(_blocks(documents, levels, total // BLOCK + 8, words, percent), percent).checkpoint()
    long = product.where("code >= 0").join(classes, F.col("a") == F.col("class")).select("code", F.col("first").alias("doc"), "size", "place", "sketch").checkpoint()

    pairs = (
        _that_can_link(product, percent).join(classes.toDF("a", "first_a", "sketch"), "a").join(classes.toDF("b", "first_b", "sketch_b"), "b")
        .select(F.col("first_a").alias("a"), F.col("first_b").alias("b"), "shared", "size", "size_b", "sketch", "sketch_b")
    )
    pairs = _able(pairs, percent).checkpoint()
    hubs = long.groupBy("code").agg(F.min(F.struct("doc", "size", "sketch")).alias("hub")).select("code", F.col("hub.doc").alias("a"), F.col("hub.size").alias("size_b"), F.col("hub.sketch").alias("sketch_b"))
    by_hub = _able(long.join(hubs, "code").where("doc != a").select("a", F.col("doc").alias("b"), "size", "size_b", "sketch", "sketch_b"), percent).distinct()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(long.select("doc"))
    sets = _candidate_sets(documents, wanted, words).persist(StorageLevel.MEMORY_AND_DISK)

    # First each document with its smallest and its most similar partner: that joins most groups.
    both = pairs.union(pairs.select("b", "a", "shared"))
    near = both.groupBy("a").agg(F.min("b").alias("least"), F.max_by("b", F.struct("shared", "b")).alias("best"))
    near = near.select("a", F.explode(F.array("least", "best")).alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = _links(near.union(by_hub).distinct(), sets, percent).checkpoint()
    groups = connected_components(links).checkpoint()

    # Then every pair that these links leave apart.
    def group(df: DataFrame, name: str) -> DataFrame:
        known = groups.toDF(name, "known")
        return df.join(known, name, "left").withColumn(f"group_{name}", F.coalesce("known", name)).drop("known")

    apart = group(group(pairs, "a"), "b").where("group_a != group_b").select("a", "b")
    members = group(long.withColumnRenamed("doc", "a"), "a")
    main = members.groupBy("code", "group_a").agg(F.count("*").alias("n")).groupBy("code").agg(F.max(F.struct("n", "group_a"))["group_a"].alias("main"), F.count("*").alias("groups"))
    members = members.join(main.where("groups > 1"), "code")
    others = members.where("group_a != main").select("code", F.col("a").alias("b"), F.col("group_a").alias("group_b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"), F.col("sketch").alias("sketch_b"))
    able = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b")) * (100 + percent) >= percent * (F.col("size") + F.col("size_b"))
    mixed = members.join(others, "code").where((F.col("group_a") != F.col("group_b")) & able & ((F.col("group_a") == F.col("main")) | (F.col("a") < F.col("b"))))
    rest = _able(mixed.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "size", "size_b", "sketch", "sketch_b"), percent)
    left = apart.union(rest).distinct().checkpoint()
    ends = left.select(F.explode(F.array("a", "b")).alias("doc_id"))
    more = _links(left, sets.where(may_be_marked(sets, "doc_id", mark_ids(ends))), percent)

    whole = connected_components(links.union(more))
    classes = classes.drop("sketch").join(whole, F.col("first") == F.col("node"), "left").select("class", F.coalesce("component", "first").alias("component_id"))
    return found.drop("sketch").join(classes, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
