"""Find benchmark passages inside documents with a prefix-filtered set join.

A document is contaminated where it repeats a window of ``window_words``
consecutive words of a benchmark item (an item with fewer words is one
window).  The join follows the prefix filter for exact containment:

1. Word pairs of the benchmark are counted over the whole corpus, which
   orders them by rarity.
2. A window can only occur where its rarest pair does, so that one pair is
   its prefix.  Neighbouring windows that share a prefix form one anchor.
3. Documents are scanned for anchor pairs only.  A bitmap of fixed size
   (``FILTER_BITS``) drops nearly all positions inside the scan; what is left
   carries the few words around it, never the text.
4. The pair's position inside the window bounds where the window may start
   and end, and the words around both pairs are compared one by one.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.staging import stage
from edupanel.sources.tables import read_table

WINDOW_WORDS = 10
# Size of the bitmap that goes to every task: 2**20 bits are 128 KB.
FILTER_BITS = 1 << 20
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pieces(text: Column) -> Column:
    """Words of a text in order, with an empty string before or after them
    where the text begins or ends with separators."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS)


def _pair(words: str, at: Column | str) -> Column:
    """Hash of the word at a position and the next one (null after the last)."""
    at = F.col(at) if isinstance(at, str) else at
    return F.xxhash64(F.get(F.col(words), at), F.get(F.col(words), at + 1))


def _single(words: str, at: str) -> Column:
    return F.xxhash64(F.get(F.col(words), F.col(at)))


def _bitmap(tokens: DataFrame, bits: int) -> Column:
    """One array of ``bits`` bits, as longs, with the bit of every token set."""
    at = F.pmod("token", F.lit(bits))
    cells = tokens.select(F.shiftright(at, 6).alias("id"), F.expr("shiftleft(1L, cast(pmod(token, 64) as int))").alias("bit"))
    filled = cells.groupBy("id").agg(F.bit_or("bit").alias("bit"))
    every = tokens.sparkSession.range(bits // 64).join(filled, "id", "left").select("id", F.coalesce("bit", F.lit(0)).alias("bit"))
    return every.agg(F.array_sort(F.collect_list(F.struct("id", "bit"))).alias("cells")).select(F.col("cells.bit")).scalar()


def _in_bitmap(token: Column, bitmap: Column, bits: int) -> Column:
    cell = F.get(bitmap, F.shiftright(F.pmod(token, F.lit(bits)), 6).cast("int"))
    return F.getbit(cell, F.pmod(token, F.lit(64)).cast("int")) == 1


def _window_starts(window: int) -> Column:
    """First words of the windows that hold the pair at ``at``."""
    length = F.least("n", F.lit(window))
    return F.sequence(F.greatest(F.col("at") - F.greatest(length - 2, F.lit(0)), F.lit(0)), F.least(F.col("at"), F.col("n") - length))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, the ``passages`` that
    repeat benchmark windows (``first`` and ``last`` word from 0, and the item)
    and ``text_hash``, the XXH64 hash of its text.

    A-Z are lower-cased; words are runs of letters, digits and non-ASCII
    characters.  A null text has no words.  Rows that share an id are told
    apart by their text; rows equal in both get equal results.  An item with
    a null id marks passages with a null item; items without words match
    nothing, and an empty benchmark leaves every document clean.  Other
    columns are ignored.
    """
    items = benchmark.select(
        F.col(item_col).alias("item"), F.xxhash64(item_text_col).alias("item_hash"), F.filter(_pieces(F.col(item_text_col)), lambda w: w != "").alias("words")
    ).dropDuplicates(["item", "item_hash"]).withColumn("n", F.size("words"))
    # One row per pair of an item: its place and hash.  Words are looked up again where they are needed.
    places = items.select("*", F.posexplode("words").alias("at", "word"))
    token = F.when(F.col("n") == 1, _single("words", "at")).otherwise(_pair("words", "at"))
    candidates = places.where((F.col("at") < F.col("n") - 1) | (F.col("n") == 1)).select("item", "item_hash", "n", "at", token.alias("token"))
    candidates = stage(candidates, "benchmark-pairs")
    any_single = F.lit(candidates.where("n = 1").limit(1).count() > 0)

    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), _pieces(F.col(text_col)).alias("words"))
    placed = texts.select("doc", "text_hash", "words", F.posexplode("words").alias("at", "word"))

    def matching(bitmap: Column) -> Column:
        pair, single = _pair("words", "at"), _single("words", "at")
        return _in_bitmap(pair, bitmap, filter_bits) | (any_single & _in_bitmap(single, bitmap, filter_bits))

    tokens = F.array(_pair("words", "at"), F.when(any_single, _single("words", "at")))
    known = placed.where(matching(_bitmap(candidates.select("token").distinct(), filter_bits)))
    counts = known.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count("*").alias("uses"))

    uses = candidates.select("token").distinct().join(counts, "token", "left").select("token", F.coalesce("uses", F.lit(0)).alias("uses"))
    order = F.min(F.struct("uses", "token", "at")).alias("prefix")
    windows = candidates.join(uses, "token").select("*", F.explode(_window_starts(window_words)).alias("start"))
    prefixes = windows.groupBy("item", "item_hash", "n", "start").agg(order)
    length = F.least("n", F.lit(window_words))
    anchors = prefixes.groupBy("item", "item_hash", length.alias("length"), F.col("prefix.token").alias("token"), F.col("prefix.at").alias("at")).agg(
        F.min("start").alias("lo"), (F.max("start") + F.col("length")).alias("hi")
    )
    reach = window_words - 1
    before = F.expr(f"reverse(slice(words, greatest(at - {reach}, 0) + 1, least(at, {reach})))")
    nearby = places.select("item", "item_hash", "at", before.alias("before"), F.expr(f"slice(words, at + 1, {window_words})").alias("after"))
    same_place = F.col("a.item").eqNullSafe(F.col("w.item")) & (F.col("a.item_hash") == F.col("w.item_hash")) & (F.col("a.at") == F.col("w.at"))
    around = anchors.alias("a").join(nearby.alias("w"), same_place).select(
        "a.item", "token", "length",
        F.expr("slice(before, 1, a.at - lo)").alias("item_before"),
        F.expr("slice(after, 1, hi - a.at)").alias("item_after"),
    )
    around = stage(around, "benchmark-anchors")

    first_word = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    n_words = F.size("words") - first_word - F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    hit = matching(_bitmap(around.select("token").distinct(), filter_bits))
    scanned = placed.where((F.col("at") == 0) | hit).select(
        "doc", "text_hash", F.when(F.col("at") == 0, n_words).alias("n_words"),
        (F.col("at") - first_word).alias("at"),
        F.when(hit, tokens).alias("tokens"),
        F.when(hit, F.expr(f"reverse(slice(words, greatest(at - {reach}, 0) + 1, least(at, {reach})))")).alias("before"),
        F.when(hit, F.expr(f"slice(words, at + 1, {window_words})")).alias("after"),
    )
    scanned = stage(scanned, "benchmark-scan")

    def run(mine: str, other: str) -> Column:
        """How many leading words two lists share."""
        same = F.zip_with(mine, other, lambda a, b: a.eqNullSafe(b))
        return F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size(same)).cast("int")

    met = scanned.where("tokens is not null").select("doc", "text_hash", "at", "before", "after", F.explode("tokens").alias("token")).join(around, "token")
    spans = met.select(
        "doc", "text_hash", "item", "length",
        (F.col("at") - run("item_before", "before")).alias("first"), (F.col("at") + run("item_after", "after") - 1).alias("last"),
    ).where("last - first + 1 >= length")
    passages = spans.groupBy("doc", "text_hash").agg(F.array_sort(F.collect_set(F.struct("first", "last", "item"))).alias("passages"))
    every = scanned.where("n_words is not null").select("doc", "text_hash", "n_words").alias("d")
    same = F.col("d.doc").eqNullSafe(F.col("p.doc")) & (F.col("d.text_hash") == F.col("p.text_hash"))
    none = F.array().cast(passages.schema["passages"].dataType)
    return every.join(passages.alias("p"), same, "left").select(
        F.col("d.doc").alias(id_col), F.col("n_words").cast("long").alias("n_words"), F.coalesce("p.passages", none).alias("passages"), F.col("d.text_hash").alias("text_hash")
    )


def covered_words(passages: Column) -> Column:
    """Words inside any of the passages, which are sorted by their first word."""
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-1).alias("last"))

    def add(so_far: Column, p: Column) -> Column:
        fresh = F.greatest(p["last"] - F.greatest(p["first"] - 1, so_far["last"]), F.lit(0))
        return F.struct((so_far["covered"] + fresh).alias("covered"), F.greatest(so_far["last"], p["last"]).alias("last"))

    return F.aggregate(passages, start, add, lambda s: s["covered"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_distinct(F.filter(F.col("passages.item"), lambda i: i.isNotNull()))
    report = found.select("doc_id", "n_words", covered_words(F.col("passages")).alias("n_hit"), items.alias("items"))
    joined = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(joined, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
