"""Language identification on character n-grams.

Texts are TF-IDF vectors over hashed n-grams of one to three characters.  Document
frequencies come from all documents that may be learned from; the classifier is
a sparse multinomial logistic regression fitted to a bounded sample of them,
with its scores calibrated on rows kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.llm.common import held_out, read_table
from zonewatch.llm.linear import SparseRows, fit_calibrated, softmax

FEATURES = 1 << 14
#: Most labelled documents that the classifier is fitted to.
SAMPLE_ROWS = 6_000
#: Texts are counted in pieces of so many characters, and so many documents at once.
PIECE, TOGETHER = 1 << 18, 64

UNKNOWN = "und"

#: ASCII letters as they are, every other ASCII character as a blank.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def _letters(text: str) -> np.ndarray:
    """The code points of ``text`` in lower case, blanks for ASCII characters other than letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)


def count_ngrams(texts: list[str | None]) -> np.ndarray:
    """How often each hashed n-gram stands in each text (texts x features)."""
    counts = np.zeros((len(texts), FEATURES), np.float32)

    blank = np.full(1, 32, np.uint32)

    def add(rows: list[int], pieces: list[np.ndarray]) -> None:
        joined = np.concatenate([*pieces, blank, blank])
        base = np.repeat(np.arange(len(rows), dtype=np.int64) * FEATURES, [len(p) for p in pieces])
        codes, n = np.zeros(len(base), np.uint32), len(base)
        for width in range(3):
            codes = codes * np.uint32(1_000_003) + joined[width:width + n] + np.uint32(1)
            hashed = (codes * np.uint32(2654435761)) >> np.uint32(18)
            found = np.bincount(base + hashed, minlength=len(rows) * FEATURES).reshape(len(rows), FEATURES)
            for row, own in zip(rows, found, strict=True):
                counts[row] += own

    rows, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        text = text or ""
        for at in range(0, len(text), PIECE):
            rows.append(i)
            # Two blanks in front keep n-grams at the end of one piece out of the next.
            pieces.append(np.concatenate([blank, blank, _letters(text[at:at + PIECE]), blank]))
            size += len(pieces[-1])
            if size >= PIECE:
                add(rows, pieces)
                rows, pieces, size = [], [], 0
    if rows:
        add(rows, pieces)
    return counts


def in_slices(texts: pd.Series | pa.Array) -> Iterator[list[str | None]]:
    """The texts, a few at a time."""
    for at in range(0, len(texts), TOGETHER):
        part = texts[at:at + TOGETHER]
        yield part.to_pylist() if isinstance(part, pa.Array) else [t if isinstance(t, str) else None for t in part]


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of ``docs`` each n-gram occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for texts in in_slices(batch.column(0)):
                seen += (count_ngrams(texts) > 0).sum(axis=0)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(held), "n": pa.array(seen[held])})

    # One row per feature reaches the driver.
    totals = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    out = np.zeros(FEATURES)
    for row in totals.collect():
        out[row["feature"]] = row["n"]
    return out


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights and bias."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        """Unit TF-IDF vectors; a text without n-grams is all zeros."""
        weighed = count_ngrams(texts) * self.idf
        return weighed / np.maximum(np.sqrt((weighed * weighed).sum(axis=1, keepdims=True)), 1e-9)

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Of each language, for each text."""
        return softmax(self.vectors(texts) @ self.weights + self.bias)


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows where text or language is null are left out.

    Document frequencies are taken over all rows; at most about ``sample_rows``
    rows, chosen by a hash of their id, fit the classifier.  Every language gives
    up to an equal part of them, so rare ones are learned too; the bias then
    accounts for how common each language is.  Without rows the model knows no
    language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", "doc_id")
    # One number per language, as the model itself has.
    common = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    total = sum(common.values())
    frequencies = document_frequencies(rows)
    idf = (np.log((1 + total) / (1 + frequencies)) + 1).astype(np.float32)
    model = LanguageModel([], idf, np.zeros((FEATURES, 0), np.float32), np.zeros(0))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, done = batch.column(1), 0
            for texts in in_slices(batch.column(0)):
                found = [(np.flatnonzero(v), v[v != 0]) for v in model.vectors(texts)]
                yield pa.RecordBatch.from_arrays([
                    languages[done:done + len(texts)],
                    pa.array([c.astype(np.int32) for c, _ in found], pa.list_(pa.int32())),
                    pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32())),
                ], ["lang", "columns", "values"])
                done += len(texts)

    if not total:
        return model
    each = sample_rows / len(common)
    share = F.create_map(*[F.lit(x) for lang, n in common.items() for x in (lang, min(1.0, each / n) * 1_000_000)])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")]).drop("doc_id")
    sample = chosen.mapInArrow(vectors, "lang string, columns array<int>, values array<float>").toArrow()
    if not len(sample):
        return model
    model.languages, labels = np.unique(np.array(sample["lang"].to_pylist(), object), return_inverse=True)
    model.languages = list(model.languages)
    columns, values = sample["columns"].combine_chunks(), sample["values"].combine_chunks()
    sparse = SparseRows(
        columns.offsets.to_numpy().astype(np.int64), columns.flatten().to_numpy(), values.flatten().to_numpy().astype(float)
    )
    weights, model.bias = fit_calibrated(sparse, labels, len(model.languages), FEATURES, l1=0.05)
    model.weights = weights.astype(np.float32)
    drawn = np.bincount(labels) / len(labels)
    model.bias = model.bias + np.log([common[lang] / total for lang in model.languages]) - np.log(drawn)
    return model


def predict_language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score`` (its probability, 0 to 1) for each text.

    A null text, one without a letter, and every text under a model that knows
    no language get ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for texts in in_slices(batch):
                p = known.probabilities(texts) if known.languages else np.zeros((len(texts), 1))
                best.append(p.argmax(axis=1))
                score.append(p.max(axis=1))
            yield pd.DataFrame({"lang": names[np.concatenate(best)], "score": np.concatenate(score).astype(float)})

    found = predict(text)
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(letters, found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        predict_language(F.col("text"), model, spark).alias("_found"),
    ).select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
