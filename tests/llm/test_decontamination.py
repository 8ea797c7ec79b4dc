import random

from pyspark.sql import functions as F

from edupanel.llm import decontamination as D


def test_a_very_long_item_is_found(spark):
    """A made-up item of 100,000 words, one document that quotes it and one that quotes it twice."""
    chance = random.Random(2)
    words = [chance.choice("ab") + str(chance.randrange(5000)) for _ in range(100_000)]
    items = spark.createDataFrame([("long", " ".join(words)), ("short", "one two")], "item_id string, text string")
    quote, other = " ".join(words[70_000:70_030]), " ".join(words[5:17])
    docs = [(1, f"start {quote} end"), (2, f"{other} then {quote}"), (3, " ".join(words[9:18]) + " no"), (4, "one Two")]
    found = D.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), items)
    got = {r.doc_id: (r.n_words, r.hit) for r in found.select("doc_id", "n_words", D.covered_words(F.col("passages")).alias("hit")).collect()}
    assert got == {1: (32, 30), 2: (43, 42), 3: (10, 0), 4: (2, 2)}
