"""How much the sources of a language differ in their words.

Identical texts of a language are collapsed first: each is tokenized once and
counts for every source it came from, as often as it came.  Terms in enough
documents are kept.  Each source, and each language as a whole, gives every
kept term a smoothed share in billionths, and two of them diverge by the sum
of (p - q)^2 / (p + q) over the terms.

Most terms are missing from most sources, where their share is the same
constant.  So a pair of sources is summed over the terms both have, and the
rest comes from how often each share occurs in one source alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edupanel.llm.staging import stage
from edupanel.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BILLION = 1_000_000_000
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
# ASCII letters in lower case, every other ASCII character a space, the rest as it is.
_PLAIN = bytes(b if b >= 128 else (b | 32 if b in _LETTERS else 32) for b in range(256))
# A task hands its counts on when it holds this many.
_HELD_COUNTS = 1_000_000
_BLOCK = 1 << 20


def count_terms(text: bytes) -> Counter[bytes]:
    """Occurrences of each term: a run of letters and non-ASCII characters, A-Z lower-cased."""
    plain, counts, start = text.translate(_PLAIN), Counter(), 0
    while start < len(plain):
        end = plain.find(b" ", start + _BLOCK)
        end = len(plain) if end < 0 else end
        counts.update(plain[start:end].split())
        start = end
    return counts


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, the number of ``docs`` it is in, its ``lang_uses``, and
    ``sources`` with the ``uses`` of each, from distinct texts with the number of
    copies each source has.

    The counts of a task leave it as one row per term, so a term meets its
    other counts in one shuffle, and its sources need none of their own.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per language and term: documents, then uses by source.
        held: dict[tuple[str, bytes], list] = {}

        def rows() -> pa.RecordBatch:
            langs, terms = zip(*held, strict=True) if held else ((), ())
            sources = [[{"source": s, "uses": n} for s, n in h[1].items()] for h in held.values()]
            kind = pa.list_(pa.struct([("source", pa.string()), ("uses", pa.int64())]))
            columns = [pa.array(langs, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array([h[0] for h in held.values()], pa.int64()), pa.array(sources, kind)]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, names=["lang", "term", "docs", "sources"])

        size = 0
        for batch in batches:
            for lang, text, sources in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "sources")), strict=True):
                copies = sum(s["copies"] for s in sources)
                for term, n in count_terms(text).items():
                    entry = held.get((lang, term))
                    if entry is None:
                        entry = held[lang, term] = [0, {}]
                    entry[0] += copies
                    uses = entry[1]
                    size -= len(uses)
                    for s in sources:
                        uses[s["source"]] = uses.get(s["source"], 0) + n * s["copies"]
                    size += len(uses)
                if size > _HELD_COUNTS:
                    yield rows()
                    size = 0
        yield rows()

    found = docs.mapInArrow(work, "lang string, term string, docs long, sources array<struct<source:string,uses:long>>").repartition("lang", "term")
    # Documents are counted with the first source of each row.
    each = found.select("lang", "term", "docs", F.posexplode("sources").alias("at", "s")).groupBy("lang", "term", "s.source").agg(
        F.sum("s.uses").alias("uses"), F.sum(F.when(F.col("at") == 0, F.col("docs")).otherwise(0)).alias("docs")
    )
    return each.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("lang_uses"), F.collect_list(F.struct("source", "uses")).alias("sources")
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` as bytes, and ``sources`` with the ``copies`` each has of it."""
    keyed = docs.withColumn("digest", F.sha2("text", 256))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = keyed.groupBy("lang", "digest").agg(F.first(F.encode("text", "UTF-8")).alias("text"))
    return texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources")


def _with_share(df: DataFrame, name: str, uses: Column | str, total: str, terms: str) -> DataFrame:
    """Add the smoothed share of a term in billionths, in whole numbers; null without kept terms."""
    uses = F.col(uses) if isinstance(uses, str) else uses
    top = (uses.cast("decimal(20,0)") + 2) * F.lit(BILLION).cast("decimal(11,0)")
    whole = F.nullif(F.col(total) + 2 * F.col(terms), F.lit(0)).cast("decimal(20,0)")
    return df.withColumns({"_top": top, "_whole": whole}).withColumn(name, F.expr("1 + _top div _whole")).drop("_top", "_whole")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` holds how far a source is from each other source of its
    language; part ``term`` its ``top_terms`` terms that it uses more than the
    language does.  Both go by falling value, then item.

    Null texts, languages and sources count as empty.  A source without kept
    terms still takes part; a language with one source has no pairs, and an
    empty table no rows.  Repeated rows count each.  Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stage(term_counts(distinct_texts(docs)).where(F.col("docs") >= min_documents), "source-terms")
    known = terms.select("lang", "term", "lang_uses", F.inline("sources"))

    # One row per source and language from here to the pairs.
    sums = known.groupBy("lang", "source").agg(F.sum("uses").alias("total"), F.count("*").alias("own_terms"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "own_terms", "terms", "lang_total"])
    groups = stage(_with_share(groups, "none", F.lit(0), "total", "terms"), "source-groups")

    shares = _with_share(known.join(groups, ["lang", "source"]), "p", "uses", "total", "terms")
    shares = stage(_with_share(shares, "q", "lang_uses", "lang_total", "terms").select("lang", "source", "term", "p", "q", "none"), "source-shares")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart("p", "q").alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)

    # Terms of a source against another source's constant for terms it lacks.
    spread = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("q"))
    alone = spread.join(others, "lang").where("source != item").groupBy("lang", "source", "item").agg(F.sum(F.col("n") * _apart("p", "q")).alias("alone"))
    a, b = shares.alias("a"), shares.alias("b")
    both = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.term") == F.col("b.term")) & (F.col("a.source") < F.col("b.source")))
    more = _apart("a.p", "b.p") - _apart("a.p", "b.none") - _apart("a.none", "b.p")
    met = both.groupBy(F.col("a.lang").alias("lang"), F.col("a.source").alias("low"), F.col("b.source").alias("high")).agg(F.sum(more).alias("more"), F.count("*").alias("shared"))

    g, h = groups.alias("g"), groups.alias("h")
    pairs = g.join(h, (F.col("g.lang") == F.col("h.lang")) & (F.col("g.source") < F.col("h.source"))).select(
        "g.lang", F.col("g.source").alias("low"), F.col("h.source").alias("high"), F.col("g.none").alias("p"), F.col("h.none").alias("q"),
        (F.col("g.terms") - F.col("g.own_terms") - F.col("h.own_terms")).alias("lacking"),
    )
    pairs = pairs.join(met, ["lang", "low", "high"], "left")
    for side, (source, item) in {"up": ("low", "high"), "down": ("high", "low")}.items():
        pairs = pairs.join(alone.select("lang", F.col("source").alias(source), F.col("item").alias(item), F.col("alone").alias(side)), ["lang", "low", "high"], "left")
    neither = F.coalesce((F.col("lacking") + F.coalesce("shared", F.lit(0))) * _apart("p", "q"), F.lit(0))
    value = sum((F.coalesce(c, F.lit(0)) for c in ("more", "up", "down")), neither)
    pairs = stage(pairs.select("lang", "low", "high", value.alias("value")), "source-pairs")
    sides = F.array(F.struct(F.col("low").alias("source"), F.col("high").alias("item")), F.struct(F.col("high").alias("source"), F.col("low").alias("item")))
    ranked = pairs.select("lang", F.inline(sides), "value").select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return ranked.withColumn("rank", F.row_number().over(best)).unionByName(typical)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the documents table."""
    return divergence(read_table(spark, data_dir, "documents"))
