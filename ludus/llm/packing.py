"""Packing documents into token sequences of one length with hardly any padding.

Each task gathers documents until they fill a group of windows, cuts them into pieces no
longer than a window and spreads the pieces by multiway differencing (Karmarkar and Karp):
the two partial partitions with the largest imbalance are merged, full windows of one onto
empty windows of the other, until one partition is left.  Its windows are nearly equal;
what still exceeds the capacity of one is cut off and fills up another.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludus.llm.common import ship_package, tokenizer_path
from ludus.llm.words import texts_of, word_tokenizer

CAPACITY = 2048
GROUP_WINDOWS = 64
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each item, by multiway differencing: loads come out nearly equal."""
    if not sizes:
        return np.zeros(0, np.int64)
    # A partial partition: imbalance, its loads (largest first, least one taken off), how it was made.
    heap, made = [], []
    for i, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[0] = size
        made.append(None)
        heap.append((-size if windows > 1 else 0, i, loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        loads = left + right[::-1]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order] - loads.min()
        made.append((a, b, order))
        heapq.heappush(heap, (-int(loads[0]), len(made) - 1, loads))
    # Back from the last partition to the items: which window each place of a partition became.
    places: dict[int, np.ndarray] = {len(made) - 1: np.arange(windows)}
    out = np.empty(len(sizes), np.int64)
    for node in range(len(made) - 1, -1, -1):
        here = places.pop(node)
        if made[node] is None:
            out[node] = here[0]
        else:
            a, b, order = made[node]
            merged = np.empty(windows, np.int64)
            merged[order] = here
            places[a], places[b] = merged, merged[::-1]
    return out


def level(pieces: list[tuple[int, int, int]], windows: np.ndarray, count: int, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Pieces (document, start, length) by window, none above ``capacity``.

    A window that holds too much gives the end of its longest piece to windows with room.
    """
    full: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    for piece, window in zip(pieces, windows.tolist(), strict=True):
        full[window].append(piece)
    loads = [sum(p[2] for p in w) for w in full]
    spare = []
    for w in range(count):
        while loads[w] > capacity:
            longest = max(range(len(full[w])), key=lambda i: full[w][i][2])
            doc, start, length = full[w][longest]
            cut = min(loads[w] - capacity, length)
            if cut == length:
                full[w].pop(longest)
            else:
                full[w][longest] = (doc, start, length - cut)
            spare.append((doc, start + length - cut, cut))
            loads[w] -= cut
    open_windows = [w for w in range(count) if loads[w] < capacity]
    while spare:
        doc, start, length = spare.pop()
        w = open_windows[-1]
        part = min(length, capacity - loads[w])
        full[w].append((doc, start, part))
        loads[w] += part
        if loads[w] == capacity:
            open_windows.pop()
        if part < length:
            spare.append((doc, start + part, length - part))
    return full


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (document, start, length) that hold every token once.

    The window count is the total over the capacity, one more whenever that is exceeded.
    """
    pieces = [(doc, start, min(capacity, n - start)) for doc, n in enumerate(lengths) for start in range(0, n, capacity)]
    whole = [[p] for p in pieces if p[2] == capacity]
    pieces = [p for p in pieces if p[2] < capacity]
    total = sum(p[2] for p in pieces)
    count = total // capacity
    if total > count * capacity:
        count += 1
    return whole + level(pieces, difference([p[2] for p in pieces], count), count, capacity) if pieces else whole


def _split_tail(lengths: list[int], keep: int) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Lengths cut down to ``keep`` tokens in all, and the pieces behind the cut."""
    head, tail = [], []
    for doc, n in enumerate(lengths):
        part = min(n, keep)
        keep -= part
        head.append(part)
        if part < n:
            tail.append((doc, part, n - part))
    return head, tail


def pack_documents(df: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: its tokens (little-endian 32-bit integers) and its place.

    Every document gets ``end_id`` after its tokens; a null or empty text is that token alone.
    Sequences are filled up to ``capacity``; what a task has left at its end goes into shorter
    ones whose lengths are powers of two, which need no padding.  Rows are packed one by one,
    so repeated rows and ids are packed as often as they occur, and a null id stays null.
    A sequence id is the task's number times 2^32 plus a running number.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path(tokenizer)).encode
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int | None, int, int, bytes]] = []   # id, start, tokens of the document, ids from start on
        tokens = 0

        def emit(windows: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    name, before, total, ids = waiting[doc]
                    rows.append((name, before + start, length, ids[4 * start:4 * (start + length)], total, sequence, offset))
                    offset += length
                sequence += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                ids = encode(value) + end
                waiting.append((name, 0, len(ids) // 4, ids))
                tokens += len(ids) // 4
                if tokens >= GROUP_WINDOWS * capacity:
                    head, tail = _split_tail([len(w[3]) // 4 for w in waiting], tokens - tokens % capacity)
                    yield emit(pack(head, capacity))
                    waiting = [(waiting[d][0], waiting[d][1] + s, waiting[d][2], waiting[d][3][4 * s:]) for d, s, _ in tail]
                    tokens %= capacity
        head, tail = _split_tail([len(w[3]) // 4 for w in waiting], tokens - tokens % capacity)
        rest, short = tokens % capacity, []
        while rest:
            size = 1 << (rest.bit_length() - 1)
            window, room = [], size
            while room:
                doc, start, length = tail.pop(0)
                part = min(room, length)
                window.append((doc, start, part))
                room -= part
                if part < length:
                    tail.insert(0, (doc, start + part, length - part))
            short.append(window)
            rest -= size
        yield emit(pack(head, capacity) + short)

    return df.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")).mapInArrow(run, PIECES)
