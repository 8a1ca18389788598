"""Near-duplicate documents by SetSketch registers.

A document is its set of five-word shingles.  Every shingle sends out a stream
of points at exponential distances, each to one of 128 registers, and a register
keeps the first point that reaches it, on a logarithmic scale.  Such registers
can be merged, and two sets agree in a register about as often as they overlap.

1. Documents with equal sets form one class; from here on a class counts once.
2. Classes that agree in a band of four registers share a bucket, and every class
   is compared with one lead in each of its buckets: the class that meets most
   others over all bands, as the original of a group of copies does.  That joins
   large groups without comparing all their pairs.
3. Where a bucket still holds classes of several components, those that share
   one of their rarest shingles are compared with each other.
4. A likelihood estimate over all registers drops pairs that are clearly apart;
   the others are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.llm.common import materialize, read_table
from zonewatch.llm.components import components
from zonewatch.llm.words import Words, mix, slices

SHINGLE_WORDS = 5
#: Registers, and how many of them make a band: at a similarity of 0.75 all 32
#: bands differ for one pair in 200,000.
REGISTERS, PER_BAND = 128, 4
BANDS = REGISTERS // PER_BAND
#: Base of the logarithmic scale, and the largest point on it.
BASE, FARTHEST = 1.001, 20.0
#: Log-likelihood by which "apart" must win before a pair is dropped unseen.
MARGIN = 15.0
#: Pairs with the same first document that one task compares.
PAIRS_TOGETHER = 100
#: Size of the filter that keeps texts nobody asks for at home: 2**26 bits, 8 MB.
FILTER_BITS = 1 << 26
#: Counters for the frequency of shingles (8 MB).
COUNTERS = 1 << 20

SKETCH_SCHEMA = "doc_id {}, n_shingles long, set_low long, set_high long, bands array<long>"


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted fingerprints.

    A text with fewer words than a shingle has its whole word sequence as the
    only one; a text without words has none.
    """
    for part in slices(texts):
        words = Words(part, lower=True)
        full = words.windows(SHINGLE_WORDS)
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            n = high - low
            if n >= SHINGLE_WORDS:
                yield np.unique(full[low:high - SHINGLE_WORDS + 1])
            elif n:
                short = np.uint64(n)
                for name in words.names[low:high]:
                    short = mix(np.array([short ^ name]))[0]
                yield np.array([short])
            else:
                yield np.zeros(0, np.uint64)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set (sets x REGISTERS, 16 bits); all must have elements."""
    sizes = np.array([len(s) for s in sets])
    owner, names = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    nearest = np.full(len(sets) * REGISTERS, np.inf)
    reached, drawn = np.zeros(len(names)), 0
    while len(names):
        # Few streams are followed further at once than many.
        ahead = int(np.clip(4096 // len(names), 1, 64))
        steps = np.arange(drawn, drawn + ahead, dtype=np.uint64)
        draw = mix(names[:, None] + mix(steps + np.uint64(1)))
        distance = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / REGISTERS
        distance[:, 0] += reached
        points = np.cumsum(distance, axis=1)
        at = owner[:, None] * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(nearest, at.ravel(), points.ravel())
        reached, drawn = points[:, -1], drawn + ahead
        # A stream beyond its set's farthest register cannot change any.
        going = reached < nearest.reshape(-1, REGISTERS).max(axis=1)[owner]
        owner, names, reached = owner[going], names[going], reached[going]
    scale = np.floor(np.log(FARTHEST / nearest) / np.log(BASE))
    return np.clip(scale, 0, 65535).astype(np.uint16).reshape(-1, REGISTERS)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles``, a 128-bit fingerprint of its set and its bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                sets = list(shingle_sets(part.column(1).to_pylist()))
                filled = [i for i, s in enumerate(sets) if len(s)]
                found = np.zeros((len(sets), REGISTERS), np.uint16)
                if filled:
                    found[filled] = registers([sets[i] for i in filled])
                low = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
                high = np.array([mix(s + np.uint64(7)).sum(dtype=np.uint64) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)), pa.array(list(found.view(np.int64)), pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "set_low", "set_high", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, SKETCH_SCHEMA.format(kind))


def may_be_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the registers ``a`` and ``b`` (pairs x REGISTERS) of sets of known
    sizes leave a similarity of ``least`` or more possible.

    The counts of larger, smaller and equal registers have known probabilities
    for every similarity; a pair is dropped if the best similarity below
    ``least`` explains them better than any above by more than ``MARGIN``.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (n_a / (n_a + n_b))[:, None]
    grid = np.r_[np.arange(0, least, 0.025), np.arange(least, 1.0001, 0.0125)][None, :]
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1 - 1e-9) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = chance(share - (1 - share) * grid), chance(1 - share - share * grid)
    equal = np.maximum(1 - above - below, 1e-9)
    fit = more * np.log(above) + less * np.log(below) + (a.shape[1] - more - less) * np.log(equal)
    near = grid[0] >= least
    return fit[:, near].max(axis=1) >= fit[:, ~near].max(axis=1) - MARGIN


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that their registers leave possible."""
    side = lambda name: classes.select(
        F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bands").alias(f"bands_{name}")
    )
    kind = classes.schema["doc_id"].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                column = lambda name: batch.column(name).to_numpy()
                bands = [batch.column(f"bands_{x}").flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for x in "ab"]
                kept = may_be_similar(*bands, column("n_a"), column("n_b"), percent / 100)
                yield batch.select(["a", "b"]).filter(pa.array(kept))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, f"a {kind}, b {kind}")


def _asked_for(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose ids are in ``asked``, and of few others.

    Ids are looked up in a bitmap of fixed size that every executor has, so texts
    can be left out before they are shuffled; when ids fill the bitmap it only
    stops to save work.  Spark does this without Python, which would have to keep
    the texts in memory while it looks at the ids.
    """
    # The first part of a bitmap begins with position 1.
    position = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    part, bit = F.bitmap_bucket_number(position), F.bitmap_bit_position(position)
    bitmap = asked.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return (
        docs.select("doc_id", "text", part.alias("_part")).join(F.broadcast(bitmap), "_part").where(is_set)
        .select("doc_id", "text")
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets overlap by ``percent`` or more.

    Texts travel once to where they are needed: each first document of a pair
    meets its partners in groups of bounded size, and a task holds one first
    document's set at a time.
    """
    # How many partners a first document has decides into how many groups they go.
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS_TOGETHER).cast("int").alias("_groups"))
    partners = pairs.join(groups, "a").select(
        F.col("b").alias("doc_id"), F.col("a").alias("_lead"),
        F.pmod(F.xxhash64("b"), F.col("_groups")).cast("int").alias("_group"), F.lit(1).alias("_role"),
    )
    leads = groups.select(
        F.col("a").alias("doc_id"), F.col("a").alias("_lead"),
        F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_group"), F.lit(0).alias("_role"),
    )
    asked = partners.unionByName(leads)
    needed = _asked_for(docs, asked).join(asked, "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = np.zeros(0, np.uint64)
        for batch in batches:
            roles, kept = batch.column("_role").to_numpy(), np.zeros(len(batch), bool)
            for i, own in enumerate(shingle_sets(t.as_py() for t in batch.column("text"))):
                if roles[i] == 0:
                    lead = own
                elif len(own) and len(lead):
                    at = np.minimum(np.searchsorted(lead, own), len(lead) - 1)
                    both = int((lead[at] == own).sum())
                    kept[i] = 100 * both >= percent * (len(own) + len(lead) - both)
            found = batch.select(["_lead", "doc_id"]).filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays(found.columns, ["a", "b"])

    order = ["_lead", "_group"]
    return needed.repartition(*order).sortWithinPartitions(*order, "_role").mapInArrow(compare, f"a {kind}, b {kind}")


def _sharing_rare_shingles(apart: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of different components in ``apart`` that can still be similar.

    If all shingles stand in one order, two sets that overlap by ``percent``
    share one among the first few of each.  The order is from rare to frequent:
    a text that strayed too far from the original of a large group has only
    shingles of its own there, and meets none of the group.  Frequencies are
    counted in a table of fixed size; where shingles share a counter the order
    is less sharp, and no pair is lost.
    """
    texts = _asked_for(docs, apart)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for own in shingle_sets(t.as_py() for t in batch.column("text")):
                np.add.at(counts, own % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    table = texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[table["counter"].to_numpy()] = table["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0)]
            for own in shingle_sets(t.as_py() for t in batch.column("text")):
                often, n = shared.value[own % np.uint64(COUNTERS)], len(own)
                # No set that is similar to this one shares fewer shingles than the smallest similar subset.
                chosen = np.lexsort((own, often))[:n + percent * n // -100 + 1 if n else 0]
                # A counter that only one text has reached holds a shingle no other text has.
                met = np.flatnonzero(often[chosen] > 1)
                found.append((own[chosen[met]], met + 1, n))
            names, places, sizes = zip(*found, strict=True)
            each = [len(x) for x in names]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(each)) - 1, each))),
                pa.array(np.concatenate(names).view(np.int64)), pa.array(np.concatenate(places)), pa.array(np.repeat(sizes, each)),
            ], ["doc_id", "shingle", "place", "n"])

    rows = materialize(
        texts.mapInArrow(first, f"doc_id {kind}, shingle long, place long, n long").join(apart, "doc_id"), "neardup"
    )
    # Of a pair, "s" is the smaller set, which needs fewer of its shingles.
    needed = lambda size: F.ceil(percent * size / (100 + percent))
    smaller = rows.where(F.col("place") <= F.col("n") - needed(2 * F.col("n")) + 1).alias("s")
    least = needed(F.col("s.n") + F.col("l.n"))
    return smaller.join(
        rows.alias("l"),
        (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.component") != F.col("l.component"))
        & (F.struct("s.n", "s.doc_id") < F.struct("l.n", "l.doc_id"))
        & (F.col("s.place") <= F.col("s.n") - least + 1) & (F.col("l.place") <= F.col("l.n") - least + 1),
    ).select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents that are linked by a similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are left out.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    linked with the document, over any number of steps) and ``kept`` (true for
    that smallest one).  Null, empty and blank texts have no shingles and link
    with nothing.  Rows that share a ``doc_id`` share the component of one of
    them.  Rows without an id stay alone, with a null component.
    """
    sketches = materialize(sketch_documents(docs), "neardup")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["set_low", "set_high"]
    first = materialize(filled.groupBy(*same).agg(F.min("doc_id").alias("_class")), "neardup")
    classes = materialize(
        filled.join(first, same).where("doc_id = _class").dropDuplicates(["doc_id"]).drop("_class", *same), "neardup"
    )

    bucketed = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    bucket = ["band", "key"]
    sizes = bucketed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(bucketed.join(sizes, bucket), "neardup")
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    leads = shared.join(met, "doc_id").groupBy(*bucket).agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("a"))
    shared = materialize(shared.join(leads, bucket), "neardup")
    stars = shared.where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()
    links = materialize(_confirmed(materialize(_estimated(stars, classes, percent), "neardup"), docs, percent), "neardup")
    joined = components(links)

    placed = shared.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = materialize(
        placed.join(mixed.where("low != high").select("band", "key"), ["band", "key"]).select("doc_id", "component").distinct(),
        "neardup",
    )
    compared = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = _sharing_rare_shingles(apart, docs, percent).join(compared, ["a", "b"], "left_anti")
    more = materialize(_estimated(rest, classes, percent), "neardup")
    if not more.isEmpty():
        links = links.unionByName(_confirmed(more, docs, percent))
        joined = components(links)

    return (
        sketches.select("doc_id", "n_shingles", *same)
        .join(first, same, "left")
        .withColumn("_class", F.when(F.col("n_shingles") > 0, F.col("_class")))
        .join(joined.withColumnRenamed("id", "_class"), "_class", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "_class", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each group to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest id stays, and of rows that share an id one.
    Rows without an id and documents without words all stay.
    """
    dropped = near_duplicates(docs, percent).where(~F.col("kept")).select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("_n")).where("_n > 1 and doc_id is not null").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti")
    return left.join(repeated, "doc_id", "left_anti").unionByName(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    ).select(*docs.columns)
