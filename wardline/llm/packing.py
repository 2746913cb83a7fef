"""Best-fit packing of tokenised documents into sequences of fixed length.

Pieces are dealt to groups that one task can hold. Each group packs its
pieces by best fit, largest first. That leaves at most one sequence per group
that is no more than half full, and two fuller ones never fit together. So
only these few and as many of the emptiest others can still gain: they go on
as items of their own into new groups, until one group holds them all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.columns import saved
from wardline.llm.tokens import encode_text, tokenizer_file
from wardline.sources.tables import read_table

LENGTH = 1024
END_ID = 2
GROUP_ITEMS = 50_000        # items that one task packs at a time


def cut_into_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Tokenise every whole text and end it with ``end_id``.

    Gives doc_id, piece (from 0), start (ids before it), length and
    ids_crc32. A document longer than ``length`` is cut into full pieces after
    a shorter first one. A null text counts as empty and has the end id alone.
    Markers such as ``<|endoftext|>`` in a text become their own id.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode_text(tokenizer, text.as_py() or ""), end_id], "<u4")
                ends = [*range(len(ids), 0, -length)][::-1]
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], length: int) -> tuple[list[int], list[int]]:
    """For items in the given order the index of the first item in the same
    sequence, and the place there. Of the open sequences that have room for an
    item, one with the least room takes it."""
    open_with: list[list[int]] = [[] for _ in range(length + 1)]    # by room left
    rooms = 0                                                        # bit r: one has room r
    owner, place = [], []
    for i, size in enumerate(sizes):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            first = open_with[room].pop()
            if not open_with[room]:
                rooms ^= 1 << room
        else:
            room, first = length, i
        owner.append(first)
        place.append(length - room)
        if room > size:
            open_with[room - size].append(first)
            rooms |= 1 << (room - size)
    return owner, place


def still_open(sequences: DataFrame, length: int) -> tuple[DataFrame, int]:
    """The sequences (id, size) that can still be combined, and their number at most.

    Every combination needs one that is at most half full. Fuller ones take part
    if the smallest sequence fits in, and no more of them than there are half
    full ones: the emptiest, since what fits into another fits into these.
    """
    counts = dict(sequences.groupBy("size").count().collect())      # at most ``length`` rows
    half_full = sum(n for size, n in counts.items() if 2 * size <= length)
    if not half_full:
        return sequences.where("false"), 0
    missing, last, share = half_full, length, 1.0
    for size in sorted(s for s in counts if length < 2 * s <= 2 * (length - min(counts))):
        if counts[size] >= missing:
            last, share = size, (2 * missing + 1000) / counts[size]
            break
        missing -= counts[size]
    # Of many equally full ones, a part chosen by hash is enough to take from.
    some = F.pmod(F.xxhash64("id", F.lit("share")), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    fuller = sequences.where((F.col("size") * 2 > length) & (F.col("size") <= length - min(counts))
                             & ((F.col("size") < last) | ((F.col("size") == last) & some)))
    return sequences.where(F.col("size") * 2 <= length).union(
        fuller.orderBy("size", "id").limit(half_full)), 2 * half_full


def pack(items: DataFrame, length: int = LENGTH) -> DataFrame:
    """Pack items (id unique, size at most ``length``) into sequences: adds
    sequence_id and offset, gapless from 0 in every sequence."""
    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("id", "ascending")])
        ids = table["id"].to_numpy()
        owner, place = best_fit(table["size"].to_pylist(), length)
        owner = np.array(owner, np.int64)
        total = np.bincount(owner, table["size"].to_numpy(), len(ids)).astype(np.int64)
        return pa.table({"id": ids, "into": ids[owner], "shift": np.array(place, np.int64), "total": total[owner]})

    placed = items.withColumns({"sequence_id": F.col("id"), "offset": F.lit(0).cast("long")})
    level = items.where(F.col("size") < length).select("id", F.col("size").cast("long"))
    count, turn = level.count(), 0
    while count:
        groups = -(-count // GROUP_ITEMS)
        grouped = level.groupBy(F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(groups)).alias("group"))
        moves = saved(grouped.applyInArrow(fit, "id long, into long, shift long, total long"), "packing")
        placed = placed.join(moves.select(F.col("id").alias("sequence_id"), "into", "shift"), "sequence_id", "left").withColumns(
            {"sequence_id": F.coalesce("into", "sequence_id"),
             "offset": F.col("offset") + F.coalesce("shift", F.lit(0))}).drop("into", "shift")
        level, count = still_open(moves.where("id = into").select("id", F.col("total").alias("size")),
                                  length) if groups > 1 else (level, 0)
        turn += 1
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Tokenise documents and place all their pieces in sequences. Repeated
    rows are packed each on its own."""
    pieces = saved(cut_into_pieces(docs, tokenizer, length).withColumn("id", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("id", F.col("length").alias("size")), length).drop("size")
    return pieces.join(places, "id").drop("id")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file())
