import os

from tokenizers import Tokenizer

import corpus_pipeline
from edupanel.llm import packing
from edupanel.session import shared_root


def test_columns_named_like_working_columns_survive(spark, sf_tiny):
    # Made-up documents: two copies and one other text.
    text = "plain words that follow one another in a line of their own"
    rows = [(1, text, 7, 8, 9), (2, text, 7, 8, 9), (3, "something else altogether, said in other words", 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, row int, id int")
    for step in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_passages):
        docs = step(spark, docs, sf_tiny)
    assert sorted(map(tuple, docs.collect())) == [rows[0], rows[2]]


def test_whole_run_keeps_only_its_result(spark, sf_tiny):
    def tables():
        root = shared_root(spark).removeprefix("file:")
        return {os.path.join(root, job, run) for job in os.listdir(root) for run in os.listdir(os.path.join(root, job)) if run.startswith("run-")}

    before = tables()
    pieces = corpus_pipeline.run(spark, sf_tiny)
    (left,) = tables() - before
    assert os.path.basename(os.path.dirname(left)) == corpus_pipeline.STAGES[-1][0]
    rows = sorted((r["sequence_id"], r["offset"], r["length"]) for r in pieces.collect())
    end = {}
    for sequence, offset, length in rows:
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert rows and max(end.values()) <= 2048


def test_packed_pieces_hold_the_tokens_of_their_documents(spark, sf_tiny):
    # Made-up documents; the long one is cut into pieces.
    texts = {1: "a short text", 2: "lorem ipsum, dolor. " * 900, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, sf_tiny).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(packing.word_tokenizer_file())
    for i, text in texts.items():
        assert [t for r in rows if r["doc_id"] == i for t in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert all(len(r["ids"]) == r["length"] for r in rows)
