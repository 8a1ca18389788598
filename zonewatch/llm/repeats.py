"""Remove passages that stand elsewhere in the corpus before.

Words are recompressed: in each round a symbol of the left half of the alphabet
and a following one of the right half are named as one.  Which half a symbol is
in, and what a pair is called, depends on its name only, so equal passages get
the same symbols everywhere except for a few words at their edges.  (A run of
one symbol stays apart, as a window inside a long run must look like one inside
a shorter run.)

1. Every window of 20 words is known by one interior symbol, the smallest of those
   that its own words decide.  Spark counts these symbols over the corpus; a window
   whose symbol occurs once is unique.
2. The others are verified by the fingerprint of all their words, for which Spark
   finds the first document that holds it.
3. Words covered by a window that stands earlier are taken out.

Documents are dealt out to blocks once, and all three steps run over the same
blocks; only symbols, fingerprints and one byte in reply travel between them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonewatch.llm.common import read_table, small_batches
from zonewatch.llm.words import Words, mix, slices

WINDOW = 20
#: Rounds of pairing: symbols of up to 4 words, decided by up to 3 more on each side.
ROUNDS = 2
LONGEST, CONTEXT = 2 ** ROUNDS, 2 ** ROUNDS - 1

#: Bytes of text in a block, blocks in a partition, and blocks that one group of symbols serves.
BLOCK_BYTES, BLOCKS_TOGETHER, BLOCKS_PER_GROUP = 1 << 21, 8, 16
#: What a document adds to a block besides its text.
ROW_BYTES = 64
#: Parts in which the names of a group are sorted, by their highest bits.
PART_BITS = 4

SENT_SCHEMA = "_group int, _block int, _names binary, _owners binary"
REPLY_SCHEMA = "_block int, _step int, _group int, _flags binary"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(24)


def recompress(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols after ``ROUNDS`` rounds, and the word that each starts at."""
    starts = np.arange(len(names))
    for level in range(ROUNDS):
        left = mix(names + np.uint64(level + 1)) & np.uint64(1) == 0
        paired = np.flatnonzero(left[:-1] & ~left[1:])
        names = names.copy()
        names[paired] = mix(names[paired] * _STEP + names[paired + 1] + np.uint64(level))
        single = np.ones(len(names), bool)
        single[paired + 1] = False
        names, starts = names[single], starts[single]
    return names, starts


def interior_symbols(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the window from each word on: the name of its smallest interior symbol and where that starts."""
    windows = len(names) - WINDOW + 1
    if windows <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    symbols, starts = recompress(names)
    order = np.full(len(names), ~np.uint64(0))
    order[starts] = (mix(symbols) >> _PLACE_BITS << _PLACE_BITS) | (starts.astype(np.uint64) & np.uint64((1 << 24) - 1))
    full = np.zeros(len(names), np.uint64)
    full[starts] = symbols
    # A symbol may start from CONTEXT words after the window's start up to where
    # the longest one still leaves CONTEXT words to its end.
    places = WINDOW - 2 * CONTEXT - LONGEST + 1
    least = order[CONTEXT:CONTEXT + windows].copy()
    for k in range(1, places):
        np.minimum(least, order[CONTEXT + k:CONTEXT + k + windows], out=least)
    near = np.arange(windows) + CONTEXT
    at = near + ((least - near.astype(np.uint64)) & np.uint64((1 << 24) - 1)).astype(np.int64)
    return full[at], at


class Block:
    """Some documents, in the order of their ids, with the names that their windows send out."""

    def __init__(self, docs: pa.Table, groups: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.groups = groups
        parts, firsts, total = [], [np.zeros(1, np.int64)], 0
        for texts in slices(t.as_py() for t in self.docs["text"]):
            words = Words(texts)
            parts.append(words.names)
            firsts.append(words.first[1:] + total)
            total += len(words.names)
        self.names, self.first = np.concatenate([np.zeros(0, np.uint64), *parts]), np.concatenate(firsts)
        symbols, at = interior_symbols(self.names)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(total)
        self.windows = np.flatnonzero(left[:len(symbols)] >= WINDOW)
        self.symbols, self.at = symbols[self.windows], at[self.windows]

    def _sorted(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of ``names`` by group, and where each group ends."""
        group = (mix(names) % np.uint64(self.groups)).astype(np.int64)
        return np.argsort(group, kind="stable"), np.cumsum(np.bincount(group, minlength=self.groups))

    def _send(self, block: int, names: np.ndarray, owners: np.ndarray) -> pa.Table:
        order, ends = self._sorted(names)
        rows = [
            {"_group": g, "_block": block, "_names": names[part].tobytes(), "_owners": owners[part].tobytes()}
            for g, part in enumerate(np.split(order, ends[:-1])) if len(part)
        ]
        return pa.Table.from_pylist(rows, pa.schema([
            ("_group", pa.int32()), ("_block", pa.int32()), ("_names", pa.binary()), ("_owners", pa.binary()),
        ]))

    def _replied(self, names: np.ndarray, replies: pa.Table, step: int) -> np.ndarray:
        """The flag that came back for each of ``names``."""
        own = replies.filter(pc.equal(replies["_step"], step)).sort_by("_group")
        flags = np.zeros(len(names), bool)
        flags[self._sorted(names)[0]] = np.frombuffer(b"".join(own["_flags"].to_pylist()), bool)
        return flags

    def distinct_symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """The windows' symbols, and whether each stands at several places here."""
        places = np.unique(self.at, return_index=True)[1]
        names, times = np.unique(self.symbols[places], return_counts=True)
        return names, times > 1

    def send_symbols(self, block: int) -> pa.Table:
        names, several = self.distinct_symbols()
        return self._send(block, names, several)

    def candidates(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows whose symbol occurs again: where they start, which fingerprint
        each has, and the first window of each fingerprint."""
        names, _ = self.distinct_symbols()
        again = self._replied(names, replies, 1)
        start = self.windows[again[np.searchsorted(names, self.symbols)]] if len(names) else self.windows
        prints = np.full(len(start), WINDOW, np.uint64)
        for k in range(WINDOW):
            prints = prints * _STEP + self.names[start + k]
        prints, first, same = np.unique(mix(prints), return_index=True, return_inverse=True)
        self.prints = prints
        return start, same, first

    def owners(self, start: np.ndarray) -> np.ndarray:
        """The id of the document that each word is in; null comes first."""
        ids = self.docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        return ids[np.searchsorted(self.first, start, "right") - 1]

    def send_windows(self, block: int, replies: pa.Table) -> pa.Table:
        start, _, first = self.candidates(replies)
        return self._send(block, self.prints, self.owners(start[first]))

    def cleaned(self, replies: pa.Table) -> pa.Table:
        """The documents without the words that a repeated window covers."""
        start, same, first = self.candidates(replies)
        repeated = self._replied(self.prints, replies, 2)[same]
        repeated |= np.arange(len(start)) != first[same]
        edges = np.zeros(len(self.names) + WINDOW + 1, np.int64)
        np.add.at(edges, start[repeated], 1)
        np.add.at(edges, start[repeated] + WINDOW, -1)
        kept = np.cumsum(edges)[:len(self.names)] == 0
        texts, removed, digests = [], [], []
        for i, text in enumerate(self.docs["text"]):
            own = kept[self.first[i]:self.first[i + 1]]
            data = text.as_py()
            words = (data or "").encode().split()
            gone = len(own) - int(own.sum())
            left = b" ".join(compress(words, own) if gone else words)
            texts.append(left.decode() if gone else data)
            removed.append(gone)
            digests.append(hashlib.sha256(left).hexdigest())
        table = self.docs.set_column(self.docs.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        return (
            table.append_column("n_words", pa.array(np.diff(self.first), pa.int64()))
            .append_column("n_removed", pa.array(removed, pa.int64()))
            .append_column("kept_sha256", pa.array(digests, pa.string()))
        )


def _unpacked(sent: pa.Table, owner_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names = [np.frombuffer(b, np.uint64) for b in sent["_names"].to_pylist()]
    owners = np.frombuffer(b"".join(sent["_owners"].to_pylist()), owner_type)
    return np.concatenate(names), owners, np.cumsum([len(n) for n in names])


def _reply(sent: pa.Table, step: int, flags: np.ndarray, ends: np.ndarray) -> pa.Table:
    return pa.table({
        "_block": sent["_block"], "_step": pa.array([step] * len(sent), pa.int32()), "_group": sent["_group"],
        "_flags": pa.array([part.tobytes() for part in np.split(flags, ends[:-1])], pa.binary()),
    })


def _in_parts(names: np.ndarray) -> Iterator[np.ndarray]:
    """Where the names of each part stand.  Equal names are in one part."""
    part = (names >> np.uint64(64 - PART_BITS)).astype(np.uint8)
    return (np.flatnonzero(part == k) for k in range(1 << PART_BITS))


def _occurs_again(sent: pa.Table) -> pa.Table:
    """Whether each symbol stands at more than one place in the corpus."""
    names, several, ends = _unpacked(sent, bool)
    flags = np.zeros(len(names), bool)
    for at in _in_parts(names):
        _, same, times = np.unique(names[at], return_inverse=True, return_counts=True)
        anywhere = np.bincount(same, several[at], len(times)) > 0
        flags[at] = ((times > 1) | anywhere)[same]
    return _reply(sent, 1, flags, ends)


def _stands_earlier(sent: pa.Table) -> pa.Table:
    """Whether a document with a smaller id has the same window."""
    names, owners, ends = _unpacked(sent, np.int64)
    flags = np.zeros(len(names), bool)
    for at in _in_parts(names):
        distinct, same = np.unique(names[at], return_inverse=True)
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, same, owners[at])
        flags[at] = first[same] < owners[at]
    return _reply(sent, 2, flags, ends)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of every 20-word window that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one; windows are judged on the texts as they come in.  All columns stay;
    ``text`` has the kept words joined by single spaces where words were taken
    out, and is unchanged elsewhere.  Added are ``n_words`` (before),
    ``n_removed`` and ``kept_sha256`` (of the kept words joined by single
    spaces); columns of these names are replaced.  Null texts have no words and
    stay null.  Rows that share a ``doc_id`` count as one document, in the order
    of their texts; rows without an id come before all others.
    """
    small_batches(docs.sparkSession)
    added = ["n_words", "n_removed", "kept_sha256"]
    docs = docs.drop(*added).withColumn("doc_id", F.col("doc_id").cast("long"))
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    groups = math.ceil(blocks / BLOCKS_PER_GROUP)
    dealt = docs.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).repartition(
        math.ceil(blocks / BLOCKS_TOGETHER), "_block"
    )

    def symbols(table: pa.Table) -> pa.Table:
        return Block(table, groups).send_symbols(table["_block"][0].as_py())

    def windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        return Block(table, groups).send_windows(table["_block"][0].as_py(), replies)

    def clean(table: pa.Table, replies: pa.Table) -> pa.Table:
        return Block(table, groups).cleaned(replies).drop_columns(["_block"])

    def with_replies(step, replies: DataFrame, schema: str | T.StructType) -> DataFrame:
        return dealt.groupBy("_block").cogroup(replies.groupBy("_block")).applyInArrow(step, schema)

    again = dealt.groupBy("_block").applyInArrow(symbols, SENT_SCHEMA).groupBy("_group").applyInArrow(_occurs_again, REPLY_SCHEMA)
    earlier = with_replies(windows, again, SENT_SCHEMA).groupBy("_group").applyInArrow(_stands_earlier, REPLY_SCHEMA)
    schema = T.StructType([
        *docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept_sha256", T.StringType()),
    ])
    return with_replies(clean, again.unionByName(earlier), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand elsewhere before, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
