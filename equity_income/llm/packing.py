"""Best-fit packing of documents into training sequences, planned on a histogram of lengths."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window, functions as F

from equity_income.llm.batches import map_batches
from equity_income.llm.tokens import ByteTokenizer, read_definition
from equity_income.session import ensure_checkpoint_dir

#: Pieces of one length are ranked in groups of about this many.
RANKED_TOGETHER = 4096


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts`` pieces of each length, by best fit from the longest down.

    Returns rows (length, first rank, number, first sequence, offset): the
    pieces of a length with ranks from the first on take one sequence each,
    all at the same offset.  Sequences filled alike are planned as one group,
    so the work depends on the lengths that occur, not on the pieces.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    # Groups of sequences filled alike: (free room, first sequence, number), by free room.
    groups: list[tuple[int, int, int]] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(groups, (length,))
            if at < len(groups):
                room, first, number = groups.pop(at)
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(room // length, left)
            used = min(number, left // each)
            for k in range(each):
                slots.append((length, rank, used, first, capacity - room + k * length))
                rank += used
            left -= used * each
            if room > each * length:
                insort(groups, (room - each * length, first, used))
            if used < number:
                insort(groups, (room, first + used, number - used))
    return slots


def tokenize_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The tokens of each text and an end token, cut into pieces of at most ``capacity``.

    Only the first piece of a longer document may be shorter.  Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        tool = ByteTokenizer(definition.value)
        for rows in batches:
            made = {c: [] for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            for doc_id, ids in zip(rows["doc_id"], map(tool.ids, rows["text"])):
                ids += end
                total = len(ids) // 4
                starts = [0, *range((total - 1) % capacity + 1, total, capacity)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    for name, value in zip(made, (doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop]))):
                        made[name].append(value)
            yield made

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """A place in a sequence of at most ``capacity`` tokens for every piece of every document.

    Lengths are counted first and the sequences planned on these counts, from
    the longest pieces down, each into the sequence with the least room that
    suffices.  The pieces then take the planned slots by their rank among
    those of equal length.  ``sequence_id`` and ``offset`` say where a piece
    lies; the pieces of a sequence follow each other without gaps.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``.  A null
    text counts as empty: its end token alone is packed.  Repeated
    rows are packed as often as they occur.  Other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = tokenize_pieces(documents, tokenizer, capacity, end_id).checkpoint()
    total = pieces.count()
    groups = total // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "group").agg(F.count("*").alias("size")).checkpoint()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("size").alias("n")).collect()}
    before = sizes.select(
        "length", "group", (F.sum("size").over(Window.partitionBy("length").orderBy("group")) - F.col("size")).alias("before")
    )
    rank = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("place", rank).join(before, ["length", "group"]).withColumn("rank", F.col("before") + F.col("place"))
    slots = spark.createDataFrame(plan_slots(counts, capacity) or [(0, 0, 0, 0, 0)], "slot_length long, first_rank long, number long, first_sequence long, offset long")
    # The plan's size depends on the capacity alone, so every task can hold it.
    return ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("number")),
    ).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
