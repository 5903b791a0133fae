"""Documents packed into sequences of a fixed number of words, best fit first.

Every partition keeps its open sequences by the room they have left.  A document goes to the
fullest sequence that it fits and that has no conflict with it; the search walks on from the
tightest fit until it finds one, and opens a new sequence where there is none.  A sequence marks
in one bitmap the sources it cannot take more of and the clusters of copies it holds.  A tree over
the rooms has the bits that all sequences below a node share, so that the search passes over
thousands of sequences with the same conflict in one step.

A sequence stays open until it is full or the partition ends.  When many are open, their texts wait
in a temporary file.

Documents longer than a sequence are cut into full sequences and a rest, which is packed like any
other.  Packing needs no shuffle, and a sequence is numbered by the place of its first piece among
all rows, so a training order survives.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from heapq import heappop, heappush
from itertools import islice
from operator import and_
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causerie.tables import read_table

CAPACITY, PER_SOURCE, MAX_OPEN = 2048, 2, 2048
CLUSTER_BITS, ROWS = 256, 256
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("words", pa.int64()), ("text", pa.string())])


@dataclass(slots=True)
class Sequence:
    """An open sequence; ``sources[n]`` marks the sources of which it holds more than ``n`` pieces."""

    room: int
    sources: list[int]
    clusters: int = 0
    pieces: list[dict] = field(default_factory=list)
    stored: list[int] = field(default_factory=list)

    def conflicts(self) -> int:
        return self.sources[-1] << CLUSTER_BITS | self.clusters

    def add(self, piece: dict, source: int, cluster: int) -> None:
        self.room -= piece["words"]
        self.pieces.append(piece)
        self.clusters |= cluster
        for i, held in enumerate(self.sources):
            if not held & source:
                self.sources[i] |= source
                break


class Packer:
    """Open sequences by room and conflicts; pieces of at most ``max_open`` are in memory, the others in a file."""

    def __init__(self, capacity: int, per_source: int, max_open: int) -> None:
        self.capacity, self.per_source, self.max_open = capacity, per_source, max_open
        self.sequences: dict[int, Sequence] = {}
        self.made = 0
        self.in_memory: set[int] = set()
        self.file = TemporaryFile()
        # For each room, heaps of sequence numbers by conflicts; for each node of the tree, the conflicts that all below it share.
        self.leaves = 1 << capacity.bit_length()
        self.by_room: list[dict[int, list[int]]] = [{} for _ in range(self.leaves)]
        self.shared = [-1] * (2 * self.leaves)

    @property
    def open(self) -> list[tuple[int, int]]:
        """``(room, number)`` of every open sequence, the fullest first."""
        return sorted((sequence.room, number) for number, sequence in self.sequences.items())

    def _update(self, room: int) -> None:
        node, shared = self.leaves + room, reduce(and_, self.by_room[room], -1)
        while node and self.shared[node] != shared:
            self.shared[node] = shared
            shared &= self.shared[node ^ 1]
            node >>= 1

    def _take(self, words: int, wanted: int) -> int | None:
        """The number of the fullest sequence with room for ``words`` and none of the ``wanted`` bits, no longer listed."""
        node = self.leaves + words
        while node:
            if not self.shared[node] & wanted:
                if node < self.leaves:
                    node *= 2
                    continue
                heaps = self.by_room[node - self.leaves]
                if free := [(heap[0], conflicts) for conflicts, heap in heaps.items() if not conflicts & wanted]:
                    number, conflicts = min(free)
                    heappop(heaps[conflicts])
                    if not heaps[conflicts]:
                        del heaps[conflicts]
                        self._update(node - self.leaves)
                    return number
            while node & 1:
                node >>= 1
            node += node > 0
        return None

    def put(self, piece: dict, source: int, cluster: int) -> Iterator[Sequence]:
        """Place a piece; yields the sequence that this fills."""
        number = self._take(piece["words"], source << CLUSTER_BITS | cluster)
        if number is None:
            number, self.made = self.made, self.made + 1
            self.sequences[number] = Sequence(self.capacity, [0] * self.per_source)
        sequence = self.sequences[number]
        sequence.add(piece, source, cluster)
        self.in_memory.add(number)
        if not sequence.room:
            yield self._finish(number)
            return
        heaps, conflicts = self.by_room[sequence.room], sequence.conflicts()
        if conflicts in heaps:
            heappush(heaps[conflicts], number)
        else:
            heaps[conflicts] = [number]
            self._update(sequence.room)
        if len(self.in_memory) > self.max_open:
            self._store()

    def _store(self) -> None:
        for number in self.in_memory:
            sequence = self.sequences[number]
            sequence.stored.append(self.file.seek(0, 2))
            pickle.dump(sequence.pieces, self.file)
            sequence.pieces = []
        self.in_memory.clear()

    def _finish(self, number: int) -> Sequence:
        sequence, earlier = self.sequences.pop(number), []
        self.in_memory.discard(number)
        for offset in sequence.stored:
            self.file.seek(offset)
            earlier += pickle.load(self.file)
        sequence.pieces = earlier + sequence.pieces
        return sequence

    def rest(self) -> Iterator[Sequence]:
        for number in list(self.sequences):
            yield self._finish(number)


def cut(doc_id: int | None, text: str, capacity: int) -> list[dict]:
    """The whole text as pieces of ``capacity`` words and a rest; ``start`` counts characters."""
    words = len(WORD.findall(text))
    if words <= capacity:
        return [{"doc_id": doc_id, "start": 0, "words": words, "text": text}] if words else []
    starts = [0] + [match.start() for i, match in enumerate(WORD.finditer(text)) if i and i % capacity == 0]
    return [{"doc_id": doc_id, "start": a, "words": min(capacity, words - i * capacity), "text": text[a:b]}
            for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(text)], strict=True))]


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, max_open: int = MAX_OPEN,
                   cluster_column: str | None = None) -> DataFrame:
    """``(sequence_id, words, doc_ids, pieces)``, one row per sequence of at most ``capacity`` words.

    A sequence holds at most ``per_source`` pieces of a source and one of each cluster of copies.
    Clusters come from ``cluster_column``, or else are texts that are identical; two clusters may
    share a bit, which only sends a piece on to another sequence.  ``pieces`` has each piece's
    ``doc_id``, ``start`` in the document, number of ``words`` and ``text``.  Ids rise with the place
    that the first piece has in ``docs``.  Together the pieces hold the
    whole of every text; null texts and texts without a word have no piece.  Null sources count
    as one source.  ``max_open`` limits the open sequences whose texts are in memory.  Repeated rows are packed as often as they come, apart from each other.  Other
    columns are not read.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 33
        packer, sources = Packer(capacity, per_source, max_open), {}

        def rows(done: list[Sequence]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([s.pieces[0]["place"] for s in done], pa.int64()), pa.array([capacity - s.room for s in done], pa.int64()),
                 pa.array([[p["doc_id"] for p in s.pieces] for s in done], pa.list_(pa.int64())),
                 pa.array([s.pieces for s in done], pa.list_(PIECE))], ["sequence_id", "words", "doc_ids", "pieces"])

        for batch in batches:
            pieces = []
            for doc_id, source, cluster, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                bits = 1 << sources.setdefault(source, len(sources)), 1 << cluster % CLUSTER_BITS
                for piece in cut(doc_id, text or "", capacity):
                    pieces.append((piece | {"place": place}, *bits))
                    place += 1
            pieces.sort(key=lambda piece: -piece[0]["words"])
            yield rows([done for piece in pieces for done in packer.put(*piece)])
        rest = packer.rest()
        while done := list(islice(rest, ROWS)):
            yield rows(done)

    cluster = F.xxhash64(cluster_column or "text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", cluster.alias("cluster"), "text")
    return texts.mapInArrow(run, "sequence_id long, words long, doc_ids array<long>, "
                                 "pieces array<struct<doc_id: long, start: long, words: long, text: string>>")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 words."""
    return pack_documents(read_table(spark, data_dir, "documents"))
