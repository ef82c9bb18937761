"""Pack tokenized documents into training sequences by best-two-fit.

Only the lengths of pieces decide how they fit together, so the plan is made
from a histogram of lengths, whose size doesn't depend on the corpus. Pieces
then take the places planned for their length in order of their rank, which is
counted in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsframe.llm.tokens import TokenIds
from newsframe.llm.words import slices
from newsframe.session import materialize

CAPACITY = 1024
END_ID = 2
#: Pieces whose ranks one task counts at a time.
RANKED_TOGETHER = 10_000


def tokenized_pieces(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by ``end_id``, cut only if longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids_crc32``, and with ``keep_ids`` the ``ids``. Of a
    cut document the first piece is the short one. NULL and empty texts are the
    end id alone. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(ranks_path)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                rows, places, ids = [], [], []
                for row, encoded in enumerate(tokens.encode_all(part.column("text"))):
                    encoded += end
                    n = len(encoded) // 4
                    starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                    for k, (start, stop) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                        piece = encoded[4 * start : 4 * stop]
                        rows.append(row)
                        places.append((k, start, stop - start, zlib.crc32(piece)))
                        if keep_ids:
                            ids.append(np.frombuffer(piece, np.int32))
                columns = [np.array(x, np.int64) for x in zip(*places, strict=True)]
                arrays = [part.column("id").take(pa.array(rows)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    arrays, names = [*arrays, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(arrays, names)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    ids = ", ids array<int>" if keep_ids else ""
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint{ids}")


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Sequences for so many pieces of each length: the lengths in a sequence, and how many there are of it.

    A sequence takes the longest piece left, then again and again the longest
    that fits. Then its smallest piece gives way to the two left pieces that
    fill the widened gap best, if they fill it better. The same sequence is
    made as often as the pieces last, so the number of steps depends on the
    capacity, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        chosen: list[int] = []
        gap = capacity
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            chosen.append(int(fits[-1]))
            left[chosen[-1]] -= 1
            gap -= chosen[-1]
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            pair = _best_pair(left, gap + smallest)
            if sum(pair) > smallest:
                left[smallest] += 1
                chosen[-1:] = pair
                for length in pair:
                    left[length] -= 1
        used = {length: chosen.count(length) for length in chosen}
        more = min(int(left[length]) // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= more * n
        plan.append((chosen, 1 + more))
    return plan


def _best_pair(left: np.ndarray, gap: int) -> tuple[int, int]:
    """Two lengths in stock with the largest sum up to ``gap``; (0, 0) if there are none."""
    longer = np.flatnonzero(left[:gap])
    at_most = np.maximum.accumulate(np.where(left[:gap] > 0, np.arange(gap), 0))
    partner = at_most[np.minimum(gap - longer, gap - 1)]
    alone = (partner == longer) & (left[longer] < 2)
    partner[alone] = at_most[longer[alone] - 1]
    sums = np.where(partner > 0, longer + partner, 0)
    best = int(sums.argmax()) if len(sums) else 0
    return (int(longer[best]), int(partner[best])) if len(sums) and sums[best] else (0, 0)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; sequences have no gaps between pieces."""
    pieces = materialize(pieces)
    groups = 1 + pieces.count() // RANKED_TOGETHER
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    counts = materialize(pieces.groupBy("length", "group").agg(F.count("*").alias("n")))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = pieces.withColumn("rank", within).join(counts.withColumn("before", before).drop("n"), ["length", "group"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("group", "before")

    stock = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in stock}
    taken, sequence = dict.fromkeys(stock, 0), 0
    for lengths, times in plan_sequences(stock, capacity):
        for length, offset in zip(lengths, accumulate(lengths, initial=0), strict=False):
            places[length].append((taken[length], sequence, offset))
            taken[length] += times
        sequence += times
    starts = {length: [p[0] for p in found] for length, found in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for length, rank in zip(batch.column("length").to_pylist(), batch.column("rank").to_pylist(), strict=True):
                first, sequence, offset = places[length][bisect_right(starts[length], rank) - 1]
                found.append((sequence + rank - first, offset))
            columns = np.array(found, np.int64).reshape(-1, 2).T
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, columns)], [*kept.schema.names, "sequence_id", "offset"])

    added = ranked.drop("rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return ranked.mapInArrow(place, added.schema)


def pack_documents(docs: DataFrame, ranks_path: str, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs``, cut what is too long and pack the pieces into as few sequences as the method finds."""
    return pack_pieces(tokenized_pieces(docs, ranks_path, keep_ids=keep_ids))
