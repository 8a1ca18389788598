"""Pack documents into token sequences of one fixed length.

Texts become token ids; a document longer than a sequence is cut into full
sequences and a rest.  Packing works on the histogram of piece lengths, not on
the pieces: lengths are placed longest first, each into the shortest packs that
have room, and packs that look alike are kept as one entry with a count.  The
plan so found depends on the sequence length, not on the number of documents;
pieces are then joined to it by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.llm.common import ROWS_PER_SLICE, materialize, read_table, unit_hash, with_running_sum
from zonewatch.llm.tokens import WordTokenizer

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k.json"

PIECE_FIELDS = [
    ("start", pa.int64(), "long"), ("length", pa.int64(), "long"), ("doc_tokens", pa.int64(), "long"),
    ("ids", pa.binary(), "binary"),
]

#: Pieces handed back at once; with 4 bytes an id this stays below 5 MB.
PIECES_PER_BATCH = 256


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame, vocabulary: str, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Cut every document's token ids into pieces no longer than a sequence.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` (with the closing ``end_id``) and ``ids``
    (little-endian unsigned 32-bit ids).  A null or empty text has the closing
    id alone, so every row gives at least one piece.
    """
    step = 4 * sequence_length

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        closing = end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            doc_ids, texts = batch.column(0), batch.column(1)

            def flush() -> pa.RecordBatch:
                taken = doc_ids.take(pa.array([r[0] for r in rows], pa.int64()))
                columns = [pa.array([r[i + 1] for r in rows], kind) for i, (_, kind, _) in enumerate(PIECE_FIELDS)]
                return pa.RecordBatch.from_arrays([taken, *columns], names)

            names = ["doc_id", *[f[0] for f in PIECE_FIELDS]]
            for i in range(len(batch)):
                ids = tokenizer.ids(texts[i].as_py() or "") + closing
                for at in range(0, len(ids), step):
                    part = ids[at:at + step]
                    rows.append((i, at // 4, len(part) // 4, len(ids) // 4, part))
                    if len(rows) >= PIECES_PER_BATCH:
                        yield flush()
                        rows = []
            if rows:
                yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *[f"{name} {sql}" for name, _, sql in PIECE_FIELDS]])
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def plan_packs(histogram: dict[int, int], sequence_length: int) -> list[tuple[int, int, int, int]]:
    """Place ``histogram`` (pieces per length) into sequences, shortest pack first.

    Returns (length, first rank, first sequence, offset): from that rank on, the
    pieces of that length go one by one to successive sequences at that offset.
    """
    packs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    rooms: list[int] = []  # the rooms in use, largest first
    placed, opened = [], 0

    def put(room: int, first: int, n: int) -> None:
        if room and not packs[room]:
            heapq.heappush(rooms, -room)
        packs[room].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank = 0
        while rank < histogram[length]:
            left = histogram[length] - rank
            while rooms and not packs[-rooms[0]]:
                heapq.heappop(rooms)
            if rooms and -rooms[0] >= length:
                room = -rooms[0]
                first, n = packs[room].pop()
                if n > left:
                    packs[room].append((first + left, n - left))
                    n = left
            else:
                # No more than the pieces left can fill; the loop stacks the others on the first layer.
                room, first, n = sequence_length, opened, -(-left // (sequence_length // length))
                opened += n
            placed.append((length, rank, first, sequence_length - room))
            put(room - length, first, n)
            rank += n
    return placed


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence, gapless from 0).

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to
    ``sequence_length``) and must be materialized, as it is read more than once.
    """
    # At most one row per length.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    spark = pieces.sparkSession
    counts = spark.createDataFrame(list(histogram.items()) or [(0, 0)], "length long, _pieces long")
    ranked = with_running_sum(
        pieces.withColumn("_place", unit_hash("doc_id", "start")).join(F.broadcast(counts), "length"),
        ["length"], "_place", ["doc_id", "start"], F.lit(1), F.ceil(F.col("_pieces") / ROWS_PER_SLICE), "_rank",
    ).select(*pieces.columns, "_rank")
    plan = np.array(sorted(plan_packs(histogram, sequence_length)), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, offset = shared.value.T
        keys = (length << 48) + rank
        for batch in batches:
            own = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + own, "right") - 1
            found = [pa.array(sequence[at] + own - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = T.StructType([
        *pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    return ranked.mapInArrow(place, schema)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(docs: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset``; with ``with_ids`` also ``ids``, from which the sequences are put
    together.  Equal rows are packed each; an empty table gives no pieces;
    columns other than ``doc_id`` and ``text`` are left out.
    """
    pieces = token_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids"))
    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    return pack_pieces(materialize(pieces.select(*kept), "packing"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary(), with_ids=False)
