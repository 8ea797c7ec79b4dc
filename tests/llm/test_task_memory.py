"""Tasks over texts hold little at a time, whatever their batches hold."""

import tracemalloc

import pyarrow as pa

from edupanel.llm import packing, toxicity


def _watch_tasks(monkeypatch, df):
    """The functions given to ``mapInArrow`` from now on, which still run."""
    given, run = [], type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, work, *a, **b: given.append(work) or run(self, work, *a, **b))
    return given


def test_token_ids_leave_a_task_in_small_batches(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    tasks = _watch_tasks(monkeypatch, docs)
    packing.token_pieces(docs, packing.word_tokenizer_file(), keep_ids=True)
    texts = pa.record_batch([pa.array(range(1201)), pa.array(["one two"] * 1201)], names=["doc_id", "text"])
    found = list(tasks[0](iter([texts])))
    assert [i for b in found for i in b["doc_id"].to_pylist()] == list(range(1201))
    assert max(b.num_rows for b in found) <= 500


def test_word_pairs_are_compared_in_little_memory(spark, monkeypatch):
    # Made-up texts: each holds nearly all of 3000 words.
    rows = [(" ".join(f"w{w}" for w in range(3000) if (w + i) % 7), i % 2) for i in range(60)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    tasks = _watch_tasks(monkeypatch, labelled)
    toxicity._separating_pairs(labelled, 10)
    tracemalloc.start()
    try:
        for _ in tasks[-1](iter([pa.record_batch([pa.array([0])], names=["id"])])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
