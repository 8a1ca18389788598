"""Toxicity scores that see through disguised words.

Writers hide insults behind digits and signs (``1d10t``), blanks and dots
(``s t u p i d``) and stretched letters (``moooron``).  Each such token is read
as the output of a noisy channel: a Viterbi search goes through the letters
that every character may stand for and finds the likeliest word under a
character model counted over the whole corpus.  Characters set apart may hold
several words (``a s t u p i d``); these are told apart by how often the corpus
has each word.  The restored text is then scored by a sparse logistic regression on words and word beginnings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.llm.common import held_out, read_table, small_batches
from zonewatch.llm.linear import SparseRows, fit_calibrated

#: Score from which a document counts as toxic.
THRESHOLD = 0.7
#: Most labelled documents that the classifier is fitted to, toxic and clean.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1_500, 3_000

#: Features whose documents are toxic about as often as others are left out.
LEAST_DEVIANCE = 12.0

#: Letters that a digit or sign may stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
BREAKS = " .-_*"
#: Cost, in nats, of a disguised letter, of a left-out repetition and of a left-out sign.
SWAPPED, STRETCHED, LEFT_OUT = 0.5, 4.0, 9.0

#: Words whose frequency is known, the most frequent of the corpus, and their most letters.
KNOWN_WORDS, LONGEST_WORD = 100_000, 24
#: Cost, in nats, of each letter of a word that is not among them.
UNKNOWN_LETTER = 2.5
#: Different words that a task counts before it hands them on.
WORDS_PER_BATCH = 200_000

#: Symbols of the character model: 0 is the edge of a word, 1 to 26 are a to z, 27 is any other letter.
SYMBOLS = 28
_SYMBOL = bytes(27 if b >= 128 else (b | 32) - 96 if chr(b).isalpha() else 0 for b in range(256))
#: Lower-case bytes of words; 0 between words.
_WORD_BYTE = bytes(b if b >= 128 else b | 32 if chr(b).isalpha() else 0 for b in range(256))
#: The same with blanks between words.
_WORD_TEXT = _WORD_BYTE.replace(b"\0", b" ")
_SIGN = np.array([chr(b) in READINGS for b in range(256)])
_BREAK = np.array([chr(b) in BREAKS for b in range(256)])

#: A run of single characters set apart, or a token of letters, digits and signs.
_TOKEN = re.compile(r"(?<!\w)(?:[A-Za-z0-9@$!][ .\-_*]){3,}[A-Za-z0-9@$!](?!\w)|[A-Za-z0-9@$|+*!]+")
_LETTER = re.compile("[A-Za-z]")
_SET_APART = re.compile(r"(?:.[ .\-_*]){3,}.")
_DISGUISED = re.compile(r"[0-9@$|+*]|![A-Za-z]|([A-Za-z])\1\1|^.[ .\-_*].[ .\-_*]", re.IGNORECASE)

#: Word beginnings of these lengths are features; the longest also holds whole shorter words.
BEGINNINGS = (4, 6, 8)
#: Bytes of a word among which repeated letters are looked for.
_REPEATED_IN = 16

#: Texts are handled together up to about so many characters, and disguised tokens kept with their readings.
TOGETHER, KEPT = 1 << 18, 20_000


def in_parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts, a few at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


class Characters:
    """Bytes of several texts in a row, with the text that each byte is from."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode() + b"\n" for t in texts]
        self.raw = b"".join(parts)
        self.ends = np.cumsum([len(p) for p in parts])

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, at, "right")

    def disguised(self) -> np.ndarray:
        """Which texts may hold a disguised word."""
        data = np.frombuffer(self.raw.translate(_SYMBOL) + bytes(5), np.uint8)
        raw = np.frombuffer(self.raw + bytes(5), np.uint8)
        n = len(self.raw)
        letter = (data > 0) & (data < 27)
        sign = _SIGN[raw]
        found = (sign[:n] & letter[1:n + 1]) | (letter[:n] & sign[1:n + 1] & (raw[1:n + 1] != 33))
        found |= letter[:n] & (data[:n] == data[1:n + 1]) & (data[:n] == data[2:n + 2])
        single, apart = letter | sign, _BREAK[raw]
        found |= single[:n] & apart[1:n + 1] & single[2:n + 2] & apart[3:n + 3] & single[4:n + 4]
        return np.unique(self.text_of(np.flatnonzero(found)))

    def beginnings(self) -> tuple[np.ndarray, np.ndarray]:
        """Features of all words of three bytes or more: (text, key), one row per length in ``BEGINNINGS``.

        A word with repeated letters counts a second time with each once, so
        that a doubled letter does not hide it.
        """
        data = np.frombuffer(self.raw.translate(_WORD_BYTE) + bytes(_REPEATED_IN), np.uint8)
        inside = data > 0
        start = np.flatnonzero(inside[2:-6] & inside[1:-7] & inside[:-8] & ~np.r_[False, inside[:-9]])
        text, keys = self.text_of(start), _keys(data[start + k] for k in range(max(BEGINNINGS)))
        repeats = np.r_[0, np.cumsum(inside[1:] & (data[1:] == data[:-1]))]
        # The end of a word is the next byte outside one.
        outside = np.flatnonzero(~inside)
        end = outside[np.searchsorted(outside, start)]
        again = repeats[np.minimum(end, start + _REPEATED_IN) - 1] > repeats[start]
        letters = data[start[again][:, None] + np.arange(_REPEATED_IN)]
        letters *= np.logical_and.accumulate(letters > 0, axis=1)
        letters[:, 1:][letters[:, 1:] == letters[:, :-1]] = 0
        letters = np.take_along_axis(letters, np.argsort(letters == 0, axis=1, kind="stable"), axis=1)
        once = _keys(letters[:, k] for k in range(max(BEGINNINGS)))
        return np.concatenate([text, text[again]]), np.concatenate([keys, once], axis=1)


def _keys(letters: Iterator[np.ndarray]) -> np.ndarray:
    """Features of words, given their first bytes: one row per length in ``BEGINNINGS``."""
    value, alive, keys = np.uint64(0), True, []
    for k, byte in enumerate(letters):
        alive = alive & (byte > 0)
        value = value | np.where(alive, byte, 0).astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in BEGINNINGS:
            # The last byte tells a beginning from a whole word.
            keys.append(value | np.uint64(255 << 56) if k < 7 else value)
    return np.stack(keys)


def character_costs(docs: DataFrame) -> np.ndarray:
    """Cost in nats of each symbol after two others, counted over all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for texts in in_parts(batch.column(0)):
                codes = np.frombuffer(Characters(texts).raw.translate(_SYMBOL), np.uint8).astype(np.int32)
                seen += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS ** 3)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"triple": pa.array(held), "n": pa.array(seen[held])})

    # One row per triple of symbols reaches the driver.
    totals = docs.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    counts = np.full(SYMBOLS ** 3, 0.5)
    for row in totals.collect():
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def word_costs(docs: DataFrame) -> dict[str, float]:
    """Cost in nats of each of the most frequent words of a to z in ``docs``; that of a word seen once under ""."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            held = [w for w in seen if w.isascii() and len(w) <= LONGEST_WORD]
            return pa.RecordBatch.from_pydict({
                "word": pa.array([w.decode() for w in held], pa.string()), "n": pa.array([seen[w] for w in held], pa.int64()),
            })

        for batch in batches:
            for texts in in_parts(batch.column(0)):
                seen.update(Characters(texts).raw.translate(_WORD_TEXT).split())
                if len(seen) > WORDS_PER_BATCH:
                    yield flush()
                    seen.clear()
        yield flush()

    totals = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # A bounded number of words reaches the driver.
    often = totals.orderBy(F.col("n").desc(), "word").limit(KNOWN_WORDS).toArrow()
    n = often["n"].to_numpy()
    costs = np.log(max(1, n.sum())) - np.log(n)
    return {"": float(np.log(max(1, n.sum()))), **dict(zip(often["word"].to_pylist(), costs.tolist()))}


@dataclass
class Restorer:
    """Finds the word behind a disguised token."""

    costs: np.ndarray
    words: dict[str, float]
    known: dict[str, str] = field(default_factory=dict)

    @cached_property
    def table(self) -> list:
        return self.costs.tolist()

    def word(self, token: str) -> str:
        """The likeliest letters behind ``token``."""
        # A path is its last letter and the path before, so that a step costs the same in long tokens.
        table, paths, before = self.table, {(0, 0): (0.0, None)}, ""
        for char in token.lower():
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}

            def reach(state: tuple[int, int], cost: float, out: tuple | None) -> None:
                if state not in reached or cost < reached[state][0]:
                    reached[state] = (cost, out)

            for (a, b), (cost, out) in paths.items():
                for letter in READINGS.get(char, char if "a" <= char <= "z" else ""):
                    symbol = ord(letter) - 96
                    reach((b, symbol), cost + table[a][b][symbol] + (letter != char) * SWAPPED, (letter, out))
                if char in BREAKS:
                    reach((a, b), cost, out)
                elif char == before:
                    reach((a, b), cost + STRETCHED, out)
                elif char in READINGS:
                    reach((a, b), cost + LEFT_OUT, out)
            paths, before = reached or paths, char
        _, path = min(((cost + table[a][b][0], out) for (a, b), (cost, out) in paths.items()), key=lambda found: found[0])
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))

    def split(self, letters: str) -> str:
        """``letters`` with blanks between the likeliest words."""
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            best.append(min(
                (best[start][0] + self.words.get(letters[start:end], self.words[""] + UNKNOWN_LETTER * (end - start)), start)
                for start in range(max(0, end - LONGEST_WORD), end)
            ))
        found, end = [], len(letters)
        while end:
            start = best[end][1]
            found.append(letters[start:end])
            end = start
        return " ".join(reversed(found))

    def __call__(self, text: str) -> str:
        """``text`` with its disguised tokens restored.

        Characters set apart are given as one word and as the likeliest words,
        where these differ: a rare word may look like several frequent ones.
        """
        def restored(match: re.Match) -> str:
            token = match[0]
            if not _LETTER.search(token) or not _DISGUISED.search(token):
                return token
            if token not in self.known:
                if len(self.known) >= KEPT:
                    self.known.clear()
                readings = [self.word(token)]
                if _SET_APART.fullmatch(token):
                    readings.append(self.split(self.word(" ".join(token[::2]))))
                self.known[token] = " ".join(dict.fromkeys(readings))
            return self.known[token]

        return _TOKEN.sub(restored, text)


@dataclass
class ToxicityModel:
    """Character costs and the weights of the features that count, by ascending key."""

    restorer: Restorer
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text, key) of every word beginning in the restored texts."""
        for i in Characters(texts).disguised():
            texts[i] = self.restorer(texts[i] or "")
        return Characters(texts).beginnings()

    @cached_property
    def _maybe(self) -> np.ndarray:
        table = np.zeros(1 << 20, bool)
        table[_short(self.keys)] = True
        return table

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of being toxic for each text; a feature counts once per text."""
        text, keys = self.features(list(texts))
        total = np.full(len(texts), self.bias)
        if len(self.keys):
            length, word = np.nonzero(self._maybe[_short(keys)])
            found = keys[length, word]
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            real = self.keys[at] == found
            pairs = np.unique(text[word[real]] * len(self.keys) + at[real])
            row, at = np.divmod(pairs, len(self.keys))
            total += np.bincount(row, self.weights[at], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _short(keys: np.ndarray) -> np.ndarray:
    """20 bits of a mixed key."""
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def deviance(keys: np.ndarray, column: np.ndarray, times: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How far the share of toxic documents with each feature is from their share
    among all features' documents (likelihood ratio statistic)."""
    ones = np.bincount(column, toxic, len(keys))
    base = min(max(toxic.mean(), 1e-6), 1 - 1e-6) if len(toxic) else 0.5
    term = lambda n, expected: n * np.log(np.where(n > 0, n, 1) / np.where(n > 0, expected, 1))
    return 2 * (term(ones, times * base) + term(times - ones, times * (1 - base)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` and from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Characters and words are counted over all of ``docs``.  At most about ``SAMPLE_TOXIC``
    and ``SAMPLE_CLEAN`` labelled documents, chosen by a hash of their id, fit
    the classifier.  Labels that are null or have no document are left out; with
    labels of one kind only, every score is that kind's.
    """
    model = ToxicityModel(Restorer(character_costs(docs), word_costs(docs)), np.zeros(0, np.uint64), np.zeros(0), 0.0)
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    count = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    million = 1_000_000
    share = [min(1.0, most / max(1, count.get(kind, 0))) * million for kind, most in enumerate((SAMPLE_CLEAN, SAMPLE_TOXIC))]
    chosen = usable.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(million)) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, done = batch.column(1), 0
            for texts in in_parts(batch.column(0)):
                text, keys = model.features(texts)
                own = [np.unique(keys[:, text == i]).view(np.int64) for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [toxic[done:done + len(texts)], pa.array(own, pa.list_(pa.int64()))], ["toxic", "keys"]
                )
                done += len(texts)

    # The sample has a bounded number of rows, whatever the number of labels.
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic").mapInArrow(
        features, "toxic int, keys array<long>"
    ).toArrow()
    kinds = sample["toxic"].to_numpy() if len(sample) else np.zeros(0, int)
    if len(set(kinds.tolist())) < 2:
        model.bias = 500.0 if kinds.any() else -500.0
        return model
    held = sample["keys"].combine_chunks()
    keys, column, times = np.unique(held.flatten().to_numpy().view(np.uint64), return_inverse=True, return_counts=True)
    often = (times > 2) & (deviance(keys, column, times, np.repeat(kinds, np.diff(held.offsets.to_numpy()))) > LEAST_DEVIANCE)
    kept, renamed = often[column], np.cumsum(often) - 1
    starts = np.r_[0, np.cumsum(kept)][held.offsets.to_numpy()]
    rows = SparseRows(starts, renamed[column[kept]], np.ones(int(kept.sum())))
    weights, bias = fit_calibrated(rows, kinds.astype(int), 2, int(often.sum()), rate=1.0, epochs=10)
    gap = weights[:, 1] - weights[:, 0]
    model.keys, model.weights = keys[often][gap != 0], gap[gap != 0]
    # The score takes both kinds to be as likely beforehand.
    model.bias = float(bias[1] - bias[0] + np.log((kinds == 0).sum() / (kinds == 1).sum()))
    return model


def toxicity_score(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """The probability (0 to 1) that each text is toxic; null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([np.zeros(0), *[shared.value.scores(texts) for texts in in_parts(batch)]]))

    return score(text)


def learn_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """A model of the label table's toxic documents, learned from two thirds of them."""
    small_batches(spark)
    labels = read_table(spark, data_dir, "labels")
    return train_toxicity_model(docs, labels.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(spark, docs, data_dir)
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity_score(F.col("text"), model, spark).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
