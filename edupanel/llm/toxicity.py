"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their beginnings, hashed into a fixed space;
beginnings let inflected and compound forms of an insult share weight.  The
machine has a weight per term and a small vector per term whose products
weigh pairs, so an insult next to a group mention can count for more than
the two apart.

Training reads at most ``max_labelled`` labelled rows.  The model's vocabulary
are the terms that tell their two classes apart by themselves, and the words
that do so only together with another: among the texts that hold one word, the
presence of the other tells the class.  Scoring reads every text whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.staging import stage
from edupanel.sources.tables import read_table

HASH_BITS = 20
PREFIX_CHARS = (4, 5, 6, 7, 8)
VOCABULARY = 2000
# A term enters the vocabulary from this chi-squared on (p below 1e-6).
MIN_CHI_SQUARED = 24.0
# The same for a word beside another one, of which there are millions of pairs.
MIN_PAIR_CHI_SQUARED = 45.0
# Words whose pairs are counted, the most frequent first, and the fewest texts they must be in.
PAIR_WORDS = 4096
MIN_PAIR_TEXTS = 30
MAX_LABELLED = 20_000
_WORDS = re.compile(r"[^\W_]+")
# Words whose terms a Python worker keeps at hand.
_CACHED_WORDS = 100_000


def _hash(term: str) -> int:
    return zlib.crc32(term.encode()) & ((1 << HASH_BITS) - 1)


def _word_hash(word: str) -> int:
    return _hash(f"{word} ")


def _term_hashes(word: str) -> list[int]:
    return [_word_hash(word), *{_hash(word[:n]) for n in PREFIX_CHARS if len(word) >= n}]


def term_finder(vocabulary: dict[int, int] | None = None) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its distinct term numbers: positions in
    ``vocabulary`` (hash to position), or plain hashes without one."""
    known: dict[str, tuple[int, ...]] = {}

    def find(text: str | None) -> np.ndarray:
        found: set[int] = set()
        for word in set(_WORDS.findall((text or "").lower())):
            terms = known.get(word)
            if terms is None:
                terms = _term_hashes(word)
                if vocabulary is not None:
                    terms = [vocabulary[t] for t in terms if t in vocabulary]
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                known[word] = terms = tuple(terms)
            if terms:
                found.update(terms)
        return np.fromiter(sorted(found), dtype=np.int64, count=len(found))

    return find


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of a fitted machine; ``terms`` holds the hash of each position."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> float:
        """Probability of the toxic class for a text with these terms."""
        v = self.factors[present]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        margin = self.bias + float(self.weights[present].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    def column(self, text: Column | str) -> Column:
        """Score of every text; null and empty texts get the score of no terms."""
        model = self

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            find = term_finder({int(t): i for i, t in enumerate(model.terms)})
            for texts in batches:
                yield pa.array([model.score(find(t.as_py())) for t in texts], pa.float64())

        return toxicity(text)


def _separating_terms(labelled: DataFrame, size: int) -> list[int]:
    """Hashes of the terms whose presence depends most on the class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = term_finder(), np.zeros((2, 1 << HASH_BITS), dtype=np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                seen[toxic.as_py()][find(text.as_py())] += 1
        used = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], names=["term", "clean", "toxic"])

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    if not n0 or not n1:
        return []
    counts = labelled.select("text", "toxic").mapInArrow(count, "term long, clean long, toxic long")
    sums = counts.groupBy("term").agg(F.sum("clean").cast("double").alias("c"), F.sum("toxic").cast("double").alias("t"))
    n = float(n0 + n1)
    seen = F.col("c") + F.col("t")
    difference = F.col("t") * (n0 - F.col("c")) - F.col("c") * (n1 - F.col("t"))
    chi = F.when(seen < n, n * difference * difference / (n0 * n1 * seen * (n - seen))).otherwise(0.0)
    best = sums.select("term", chi.alias("chi")).where(F.col("chi") >= MIN_CHI_SQUARED).orderBy(F.desc("chi"), "term").limit(size)
    return [r["term"] for r in best.collect()]


def _word_hashes(text: str | None) -> set[int]:
    """Hashes of the whole words of a text."""
    return {_word_hash(w) for w in set(_WORDS.findall((text or "").lower()))}


def _separating_pairs(labelled: DataFrame, size: int) -> list[int]:
    """Hashes of the words that tell the classes apart beside another word and
    better than by themselves, both words of each pair.

    The sample is bounded, so its presence bits (one per row and word) fit in
    memory; tasks share out the pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << HASH_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[list(_word_hashes(text.as_py()))] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["term", "texts"])

    texts = labelled.select("text").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    common = texts.where(F.col("texts") >= MIN_PAIR_TEXTS).orderBy(F.desc("texts"), "term").limit(PAIR_WORDS)
    words = np.array([r["term"] for r in common.collect()], dtype=np.int64)
    if len(words) < 2:
        return []
    at = {int(w): i for i, w in enumerate(words)}

    @F.arrow_udf("binary")
    def presence(batch: pa.Array) -> pa.Array:
        out = []
        for text in batch:
            row = np.zeros(len(at), dtype=bool)
            row[[at[h] for h in _word_hashes(text.as_py()) if h in at]] = True
            out.append(np.packbits(row).tobytes())
        return pa.array(out, pa.binary())

    rows = labelled.select(presence("text").alias("bits"), "toxic").toArrow()
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
    toxic = rows["toxic"].to_numpy().astype(bool)
    block = 256

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch.column(0).to_pylist():
                both, bad = (np.zeros((min(block, len(words) - start), len(words)), np.float32) for _ in range(2))
                own = np.zeros((2, len(words)))
                for lo in range(0, len(bits), 256):
                    x = np.unpackbits(bits[lo : lo + 256], axis=1, count=len(words)).astype(np.float32)
                    y = toxic[lo : lo + 256]
                    both += x[:, start : start + block].T @ x
                    bad += x[y, start : start + block].T @ x[y]
                    own += [x.sum(0), x[y].sum(0)]
                with np.errstate(divide="ignore", invalid="ignore"):
                    alone = len(bits) * (own[1] * len(bits) - own[0] * toxic.sum()) ** 2 / (toxic.sum() * (~toxic).sum() * own[0] * (len(bits) - own[0]))
                least = np.maximum(MIN_PAIR_CHI_SQUARED, 2 * np.nan_to_num(alone, posinf=0))
                # A few rows at a time, since each step of the formula makes another table of doubles.
                for lo in range(0, len(both), 16):
                    # Among the texts with the row's word: does the column's word tell the class?
                    n, t = own[:, start + lo : start + min(lo + 16, len(both)), None]
                    n_both, n_bad = both[lo : lo + 16], bad[lo : lo + 16]
                    with np.errstate(divide="ignore", invalid="ignore"):
                        beside = n * (n_bad * n - n_both * t) ** 2 / (t * (n - t) * n_both * (n - n_both))
                    a, b = np.nonzero(np.nan_to_num(beside, posinf=0) >= least)
                    yield pa.RecordBatch.from_arrays([pa.array(words[start + lo + a]), pa.array(words[b]), pa.array(beside[a, b].astype(float))], names=["a", "b", "chi"])

    starts = labelled.sparkSession.range(0, len(words), block, -(-len(words) // block))
    pairs = starts.mapInArrow(compare, "a long, b long, chi double")
    terms = pairs.select(F.explode(F.array("a", "b")).alias("term"), "chi").groupBy("term").agg(F.max("chi").alias("chi"))
    return [r["term"] for r in terms.orderBy(F.desc("chi"), "term").limit(size).collect()]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = MAX_LABELLED,
    vocabulary_size: int = VOCABULARY,
) -> ToxicityModel:
    """Fit on the documents that ``labels`` marks 0 or 1.

    Of more than ``max_labelled`` labels, those with the smallest hashed ids
    are used.  Rows with a null id or label are left out and a document with
    both labels counts as toxic.  When a class is missing or no term tells the
    classes apart, the model scores every text with the share of toxic labels.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = stage(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "toxicity-labelled")

    terms = list(dict.fromkeys(_separating_terms(labelled, vocabulary_size) + _separating_pairs(labelled, vocabulary_size)))
    if not terms:
        toxic, n = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
        return ToxicityModel(float(np.log((toxic + 0.5) / (n - toxic + 0.5 + (n == 0)))), np.zeros(0, int), np.zeros(0), np.zeros((0, 1)))

    vocabulary = {t: i for i, t in enumerate(terms)}

    @F.arrow_udf("array<string>")
    def names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = term_finder(vocabulary)
        for batch in batches:
            yield pa.array([[str(i) for i in find(t.as_py())] for t in batch], pa.list_(pa.string()))

    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(terms))], inputCol="terms", outputCol="features").setBinary(True).setMinTF(1.0)
    rows = vectors.transform(labelled.select(names("text").alias("terms"), F.col("toxic").cast("double").alias("label"))).select("features", "label").persist()
    machine = FMClassifier(factorSize=4, maxIter=100, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=7, solver="adamW")
    fitted = machine.fit(rows)
    rows.unpersist()
    return ToxicityModel(float(fitted.intercept), np.array(terms), fitted.linear.toArray(), fitted.factors.toArray())


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, kept from training to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted outside the held-out ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
