"""Best-fit packing of token sequences by linear grouping.

Documents are cut into pieces of at most one sequence.  How many pieces have
each length is all that a packing depends on, and there are no more lengths
than tokens in a sequence, so the plan is made from that table whatever the
size of the corpus:

* large lengths are divided into groups of equal cardinality and rounded up to
  the longest in their group;
* for these few sizes, the fewest sequences are found as a linear programme over
  configurations (sets of sizes that fit a sequence), rounded down;
* the actual pieces of a group take the places of its rounded size;
* the rest, above all small pieces, goes best-fit into the remaining room.

Pieces are then numbered within their length, and find their place in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.llm.byte_bpe import encode_texts
from flowsmith.llm.tables import stored
from flowsmith.llm.texts import arrow_function

#: Tokens in a sequence, and groups of large lengths.
SEQUENCE_TOKENS, GROUPS = 2048, 64
#: Lengths above this share of a sequence are large; shorter pieces fill the room.
LARGE_SHARE = 3
#: Pieces of one length that are numbered together.
NUMBERED_ROWS = 8192


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size is in the fitting set with the highest total price."""
    back = np.arange(capacity + 1) - sizes[:, None]
    value, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        options = np.where(back >= 0, value[back] + prices[:, None], 0.0)
        pick = options.argmax(0)
        value = options[pick, np.arange(capacity + 1)]
        picks.append(np.where(value > 0, pick, -1))
    counts, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            counts[pick[room]] += 1
            room -= int(sizes[pick[room]])
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many whole sequences use each, by column generation."""
    basis = np.diag((capacity // sizes).astype(float))
    amounts = demand / np.diag(basis)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_configuration(sizes, np.maximum(prices, 0), capacity)
        if column @ prices <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratios.argmin())
        amounts = amounts - ratios[leaves] * change
        amounts[leaves], basis[:, leaves] = ratios[leaves], column
    return [(basis[:, i].astype(int), int(amounts[i] + 1e-6)) for i in range(len(sizes)) if amounts[i] >= 1 - 1e-6]


class PackingPlan:
    """Places for all pieces, as runs of equal pieces in consecutive sequences.

    ``rows`` holds ``(length, rank, count, sequence, each, offset)``: the pieces
    of a length from ``rank`` on go to sequences from ``sequence`` on, ``each`` to
    a sequence, the first at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS):
        self.capacity, self.rows, self.sequences = capacity, [], 0
        self.left = {size: n for size, n in sorted(counts.items(), reverse=True) if n}
        self.next_rank: dict[int, int] = defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._pack_large(groups)
        for size in list(self.left):
            self._best_fit(size)

    def _place(self, size: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.rows.append((size, self.next_rank[size], count, sequence, each, offset))
        self.next_rank[size] += count
        self.left[size] -= count

    def _pack_large(self, groups: int) -> None:
        large = [(size, n) for size, n in self.left.items() if self.capacity // LARGE_SHARE < size < self.capacity]
        if not large:
            return
        lengths, n = np.array(large).T
        ends = np.cumsum(n)
        # Each group starts where an equal share of the pieces does, at a new length.
        group = (ends - n) * groups // ends[-1]
        sizes = np.array([lengths[group == g].max() for g in np.unique(group)])
        demand = np.array([n[group == g].sum() for g in np.unique(group)], float)
        members = [list(lengths[group == g]) for g in np.unique(group)]
        for column, amount in configurations(sizes, demand, self.capacity):
            slots = [members[g] for g in np.flatnonzero(column) for _ in range(column[g])]
            while amount:
                offset, used = 0, {}
                chosen = []
                for slot in slots:
                    size = next((int(s) for s in slot if self.left[int(s)] > used.get(int(s), 0)), None)
                    if size is None:
                        break
                    used[size] = used.get(size, 0) + 1
                    chosen.append(size)
                if len(chosen) < len(slots):
                    break
                take = min([amount, *(self.left[size] // k for size, k in used.items())])
                for size in chosen:
                    self._place(size, take, self.sequences, 1, offset)
                    offset += size
                self.room[self.capacity - offset].append((self.sequences, take))
                self.sequences += take
                amount -= take

    def _best_fit(self, size: int) -> None:
        while self.left[size]:
            room = min((r for r, runs in self.room.items() if r >= size and runs), default=None)
            if room is None:
                room = self.capacity
                self.room[room].append((self.sequences, -(-self.left[size] // (room // size))))
                self.sequences += self.room[room][-1][1]
            first, n = self.room[room].pop()
            each = min(room // size, self.left[size])
            take = min(n, self.left[size] // each)
            self._place(size, take * each, first, each, self.capacity - room)
            self.room[room - each * size].append((first, take))
            if n > take:
                self.room[room].append((first + take, n - take))


def token_pieces(text: Column, tokenizer_path: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> Column:
    """``struct<n:long, crc32:array<long>>``: a text's tokens with its end mark, and each piece's checksum.

    Only the first piece can be shorter than ``capacity``.  A null text is empty.
    """
    end = np.array([end_id], "<u4")

    def cut(texts: pa.Array) -> pa.Array:
        sizes, sums = [], []
        for ids in encode_texts(texts, tokenizer_path):
            ids = np.concatenate([ids.astype("<u4"), end])
            head = (len(ids) - 1) % capacity + 1
            sizes.append(len(ids))
            sums.append([zlib.crc32(ids[max(0, stop - capacity):stop])
                         for stop in range(head, len(ids) + 1, capacity)])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
                                          ["n", "crc32"])

    return arrow_function(cut, "struct<n:long,crc32:array<long>>")(text)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every piece of every row of ``docs`` (doc_id, text).

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Repeated rows and rows with null ids are packed each by itself; an empty or
    null text is one piece that holds the end mark.
    """
    spark = docs.sparkSession
    head = F.pmod(F.col("t.n") - 1, F.lit(capacity)) + 1
    cut = docs.select("doc_id", token_pieces(F.col("text"), tokenizer_path, end_id, capacity).alias("t"))
    pieces = stored(cut.select("doc_id", head.alias("head"), F.posexplode("t.crc32").alias("piece", "ids_crc32"))
                    .select("doc_id", "piece", "ids_crc32",
                            F.when(F.col("piece") == 0, 0).otherwise(F.col("head") + (F.col("piece") - 1) * capacity)
                            .cast("long").alias("start"),
                            F.when(F.col("piece") == 0, F.col("head")).otherwise(capacity).cast("long").alias("length"),
                            F.monotonically_increasing_id().alias("row")))
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = PackingPlan(counts, capacity)
    parts = spark.createDataFrame([(size, n // NUMBERED_ROWS + 1) for size, n in counts.items()],
                                  "length long, parts long")
    pieces = pieces.join(F.broadcast(parts), "length").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.col("parts"))).drop("parts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    starts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = pieces.withColumn("number", number).join(starts, ["length", "part"]).withColumn(
        "rank", F.col("number") + F.col("before"))
    # Its rows follow from the number of lengths and groups, not from that of pieces.
    places = spark.createDataFrame(plan.rows, "size long, first long, count long, sequence long, each long, at long")
    k = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(places), (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first"))
                       & (F.col("rank") < F.col("first") + F.col("count"))).select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(k / F.col("each"))).alias("sequence_id"),
        (F.col("at") + F.pmod(k, F.col("each")) * F.col("length")).alias("offset"))
