"""Languages that few documents are in, and scripts other than Latin."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from zonewatch.llm import language


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    rng = random.Random(4)
    letters = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "абвгдежз"}
    write = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20))
    rows = [(i, write(lang), lang) for i, lang in enumerate(["aa"] * 2_000 + ["bb"] * 2_000 + ["cc"] * 12)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=150)
    asked = spark.createDataFrame([(lang, write(lang)) for lang in letters for _ in range(20)], "lang string, text string")
    found = asked.select("lang", language.predict_language(F.col("text"), model, spark)["lang"].alias("found"))
    assert found.where("lang != found").count() == 0


def test_ngrams_are_of_characters():
    counts = language.count_ngrams(["дом", "ДОМ", "d-o m", "D o+m", "", None])
    # Two blanks, three letters, a blank: an n-gram of each width starts at every one of them.
    assert counts.sum(axis=1)[:2].tolist() == [18, 18]
    assert np.array_equal(counts[0], counts[1]) and np.array_equal(counts[2], counts[3])
    assert not counts[4:].any()
