import random

import numpy as np

from edupanel.llm import toxicity


def test_a_label_that_only_a_pair_of_words_tells(spark):
    """Made-up texts: toxic with both or neither of two words, clean with one of them."""
    chance = random.Random(8)
    filler = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(4000):
        a, b = chance.random() < 0.5, chance.random() < 0.5
        words = chance.sample(filler, 12) + ["those"] * a + ["vermin"] * b
        chance.shuffle(words)
        rows.append((i, " ".join(words), int(a == b)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic").where("doc_id < 3000"))
    right = docs.where("doc_id >= 3000").select(((model.column("text") >= 0.5).cast("int") == docs.toxic).cast("int").alias("ok"))
    assert right.groupBy().avg("ok").first()[0] >= 0.9


def test_score_equals_the_sum_over_all_pairs():
    random_ = np.random.default_rng(1)
    model = toxicity.ToxicityModel(0.1, np.arange(9), random_.normal(size=9), random_.normal(size=(9, 4)))
    present = np.array([0, 3, 4, 8])
    margin = 0.1 + sum(model.weights[i] for i in present)
    margin += sum(model.factors[i] @ model.factors[j] for i in present for j in present if i < j)
    assert np.isclose(model.score(present), 1 / (1 + np.exp(-margin)))
