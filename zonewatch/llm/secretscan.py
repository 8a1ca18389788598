"""Secrets in texts: known patterns, and strings that look random.

Patterns find assigned passwords and tokens, access key ids and hexadecimal
runs.  Other secrets are found by two character Markov models, one of random
strings and one of ordinary identifiers and words: a run of characters is
reported when it is likelier random by more than such strings are rare.  Both
models are counted over all texts, with the pattern matches as the labelled
random strings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.llm.common import read_table

#: Kinds of spans in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"(?=[PSTApsta])(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Fewest characters of an assigned value.
LEAST_ASSIGNED = 12

#: A run that the models compare.
_RUN = re.compile(r"(?<![\w+/=-])[\w+/=-]{16,}")
#: How many times likelier random a run must be: about one run in a million is taken to be a secret.
LEAST_RATIO = 1e6

#: Symbols of the models: each ASCII letter and digit, five signs, and any byte of another letter.  0 ends a run.
_ALPHABET = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/=-_"
SYMBOLS = len(_ALPHABET) + 2
_SYMBOL = bytes(SYMBOLS - 1 if b >= 128 else _ALPHABET.find(b) + 1 for b in range(256))
#: Share of each model that takes every next symbol to be as likely: few random
#: strings are known, and those may be of one kind.
_EVEN_RANDOM, _EVEN_ORDINARY = 0.5, 0.001

#: Bytes of a text that are counted at once.
_PIECE = 1 << 20

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every pattern match, by start; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= LEAST_ASSIGNED]
    found += [(m.start(), kind, m.end()) for kind, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    return sorted(found)


def count_pairs(data: bytes) -> np.ndarray:
    """How often each symbol follows each other in ``data`` (first x second), flat."""
    codes = data.translate(_SYMBOL)
    seen = np.zeros(SYMBOLS * SYMBOLS, np.int64)
    for at in range(0, len(codes) - 1, _PIECE):
        part = np.frombuffer(codes, np.uint8)[at:at + _PIECE + 1].astype(np.int32)
        seen += np.bincount(part[:-1] * SYMBOLS + part[1:], minlength=len(seen))
    return seen


@dataclass
class SecretModel:
    """``gain[a, b]``: by how much symbol b after a speaks for a random string, in nats."""

    gain: np.ndarray

    def ratio(self, run: str) -> float:
        """Log-likelihood ratio of random against ordinary."""
        codes = np.frombuffer(run.encode().translate(_SYMBOL), np.uint8)
        return float(self.gain[codes[:-1], codes[1:]].sum())

    def spans(self, text: str) -> list[Span]:
        """Pattern matches and, apart from these, the runs that look random, by start."""
        known = pattern_spans(text)
        added, at, reach = [], 0, 0
        for run in _RUN.finditer(text):
            while at < len(known) and known[at][0] < run.end():
                reach = max(reach, known[at][2])
                at += 1
            if reach <= run.start() and self.ratio(run[0]) > np.log(LEAST_RATIO):
                added.append((run.start(), 3, run.end()))
        return sorted(known + added) if added else known


def train_secret_model(docs: DataFrame) -> SecretModel:
    """Count both models over the texts of ``docs``; null texts are empty.

    Texts without a pattern match leave the random model even: every string of
    its length is as likely.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, every = np.zeros(SYMBOLS ** 2, np.int64), np.zeros(SYMBOLS ** 2, np.int64)
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                every += count_pairs(text.encode())
                reach = 0
                for start, kind, end in pattern_spans(text):
                    if start >= reach:
                        secret = _ASSIGN.match(text, start)[1] if kind == 0 else text[start:end]
                        random += count_pairs(secret.encode())
                        reach = end
        held = np.flatnonzero(every)
        yield pa.RecordBatch.from_pydict({"pair": held, "random": random[held], "every": every[held]})

    # One row per pair of symbols reaches the driver.
    totals = docs.select("text").mapInArrow(count, "pair long, random long, every long").groupBy("pair").agg(
        F.sum("random").alias("random"), F.sum("every").alias("every")
    ).toArrow()
    counts = np.zeros((2, SYMBOLS ** 2))
    counts[:, totals["pair"].to_numpy()] = totals["random"].to_numpy(), totals["every"].to_numpy()
    # Only symbols inside runs count.
    random, every = counts.reshape(2, SYMBOLS, SYMBOLS)[:, 1:, 1:]

    def costs(pairs: np.ndarray, even: float) -> np.ndarray:
        # After a symbol that was seen little, the next is as frequent as overall.
        overall = pairs.sum(axis=0) / max(pairs.sum(), 1)
        share = (pairs + SYMBOLS * overall) / (pairs.sum(axis=1, keepdims=True) + SYMBOLS)
        return -np.log((1 - even) * share + even / (SYMBOLS - 1))

    gain = np.zeros((SYMBOLS, SYMBOLS))
    gain[1:, 1:] = costs(every - random, _EVEN_ORDINARY) - costs(random, _EVEN_RANDOM)
    # Rules of dashes and drawn-out letters are rare but not random.
    np.fill_diagonal(gain, np.minimum(gain.diagonal(), 0))
    return SecretModel(gain)


def find_secrets(text: Column, model: SecretModel, spark: SparkSession) -> Column:
    """The secrets in each text: an array of ``kind``, ``start`` and ``end``
    (characters, end exclusive), by start, then in the order of ``KINDS``.

    Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for texts in batches:
            yield pa.array([
                [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in shared.value.spans(t.as_py() or "")]
                for t in texts
            ], pa.list_(kind))

    return find(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets as text, counts of those that patterns find, and a digest of these."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", find_secrets(F.col("text"), train_secret_model(docs), spark).alias("_found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("_found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("_found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[of(kind) for kind in KINDS[:3]], F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("_found")).alias("spans"),
    )
