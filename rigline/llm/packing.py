"""Best-fit packing of documents into fixed-length training sequences.

How many pieces there are of each length decides how they pack, so the plan is
made from a table of at most ``capacity`` counts.  Dominance reduction comes
first: a set of pieces that can take the place of every other set around its
first piece is fixed for good (Martello and Toth).  Best fit in order of
falling length packs what remains.  Pieces then find their place by length
and number, spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.llm.shared import id_or_null, numbered_within, plain_id, stored
from rigline.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Encode every text, add ``end_id`` and cut documents longer than ``capacity``.

    Pieces of a cut document hold ``capacity`` ids, but for the first, which
    takes the remainder.  A null text counts as empty: its piece is the end id.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = end_id.to_bytes(4, "little")
        for rows in frames:
            for at in range(0, len(rows), 500):
                part, out = rows.iloc[at : at + 500], []
                for doc_id, ids in zip(part.doc_id.tolist(), encoder(tokenizer).encode(part.text.tolist()), strict=True):
                    ids += end
                    total = len(ids) // 4
                    starts = [0, *range(total % capacity or capacity, total, capacity)]
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                        out.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(plain_id("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(cut, PIECES).withColumn("doc_id", id_or_null("doc_id"))


class SequencePlan:
    """Places for pieces by length: ``segments`` of (length, first number, pieces a sequence, sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = Counter({length: n for length, n in counts.items() if n})
        self.used: Counter = Counter()
        self.sequences = 0
        self.segments: list[tuple[int, int, int, int, int]] = []
        self._fix_dominant_sets()
        self.reduced = sum(self.left.values())
        self._best_fit()

    def _place(self, length: int, sequences: int, each: int, first: int, offset: int) -> None:
        self.segments.append((length, self.used[length], each, first, offset))
        self.used[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]

    def _dominant_set(self, length: int) -> list[int] | None:
        """A set with a piece of ``length`` that can replace any other such set, or None."""
        room = self.capacity - length
        others = self.left.copy()
        others[length] -= 1
        lengths = sorted(x for x, n in others.items() if n)
        smallest = [x for x in lengths[:3] for _ in range(min(3, others[x]))][:3]
        fitting = [x for x in lengths if x <= room]
        if not fitting:
            return [length]
        best = fitting[-1]
        if best == room or len(smallest) < 2 or smallest[0] + smallest[1] > room:
            return [length, best]  # alone it fills the room, or no two pieces fit there
        if len(smallest) == 3 and sum(smallest) <= room:
            return None
        others[best] -= 1
        second = max((x for x in fitting if others[x] and x <= room - best), default=None)
        others[best] += 1
        if second is None:
            return None
        above = [x for x in lengths if x > second][:2]
        pair = [x for x in above for _ in range(min(2, others[x]))][:2]
        return [length, best, second] if len(pair) < 2 or sum(pair) > room else None

    def _fix_dominant_sets(self) -> None:
        for length in sorted(self.left, reverse=True):
            while self.left[length] and (found := self._dominant_set(length)):
                need = Counter(found)
                times = min(self.left[x] // n for x, n in need.items())
                offset = 0
                for x, n in need.items():
                    self._place(x, times, n, self.sequences, offset)
                    offset += n * x
                self.sequences += times

    def _best_fit(self) -> None:
        """Longest first, each into the fullest sequence with room; equal sequences are filled together."""
        open_by_room: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        for length in sorted(self.left, reverse=True):
            while n := self.left[length]:
                room = next((r for r in range(length, self.capacity) if open_by_room[r]), self.capacity)
                each = min(n, room // length)
                if room < self.capacity:
                    first, sequences = open_by_room[room].pop()
                else:
                    first, sequences = self.sequences, n // each
                    self.sequences += sequences
                filled = min(sequences, n // each)
                self._place(length, filled, each, first, self.capacity - room)
                open_by_room[room - each * length].append((first, filled))
                if filled < sequences:
                    open_by_room[room].append((first + filled, sequences - filled))


def assign_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (doc_id, piece, length of 1 to ``capacity``, any more)."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = sorted(SequencePlan(counts, capacity).segments)
    table = np.array(plan, dtype=np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys = table[:, 0] << 44 | table[:, 1]
        size, nth = length.to_numpy(), number.to_numpy()
        row = table[np.searchsorted(keys, size << 44 | nth, side="right") - 1]
        nth = nth - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * size})

    numbered = numbered_within(pieces, ["length"], ["doc_id", "piece"], "number_of_length")
    columns = [F.col(c) for c in pieces.columns]
    return numbered.select(*columns, place("length", "number_of_length").alias("place")).select(*columns, "place.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece, start, length, ids (unsigned
    32-bit, little-endian), sequence_id and offset there.  Repeated rows are
    packed as often as they occur; an empty table gives no pieces.
    """
    return assign_sequences(stored(cut_documents(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)
