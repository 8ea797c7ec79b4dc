from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions import columns as C


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (23, 4000), (23, 20000), (956, 1598), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(C.percent("a", "b")).collect()]
    assert got == [3.12, 0.57, 0.12, 59.82, None]


def test_facility_index_and_flags(spark):
    flags = presets.INDEX_FLAGS
    rows = [
        tuple([0] * 8),
        tuple([1] + [0] * 7),
        tuple([1] * 5 + [0] * 3),
        tuple([1] * 8),
        tuple([None] * 8),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{f} int" for f in flags))
    idx = C.facility_index(flags)
    out = df.select(idx.alias("i")).select("i", C.flag_any("i").alias("any"), C.flag_exactly("i", 5).alias("five"), C.flag_exactly("i", 8).alias("all"))
    assert [tuple(r) for r in out.collect()] == [(0, 0, 0, 0), (1, 1, 0, 0), (5, 1, 1, 0), (8, 1, 0, 1), (0, 0, 0, 0)]


def test_age_band_edges(spark):
    df = spark.createDataFrame([(a,) for a in (14, 15, 29, 30, 59, 60, None)], "age int")
    kept = df.filter(F.col("age").between(15, 59))
    assert [r[0] for r in kept.select(C.age_band("age")).collect()] == ["Jovem", "Jovem", "Adulto", "Adulto"]
    assert df.filter(F.col("age").isNull()).select(C.age_band("age")).first()[0] is None


def test_race_and_sex_codebooks(spark):
    df = spark.createDataFrame([(c,) for c in range(8)] + [(None,)], "r int")
    got = [r[0] for r in df.select(C.recode("r", presets.RACE_LABELS)).collect()]
    assert got == ["0", "Branca", "Preta", "Parda", "Amarela", "Indígena", "6", "7", None]
    sexes = spark.createDataFrame([("F",), ("M",), ("",), (None,)], "s string")
    assert [r[0] for r in sexes.select(C.recode("s", presets.SEX_LABELS)).collect()] == ["Feminino", "Masculino", "", None]


def test_finite_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (float("-inf"),), (1.0,)], "x double")
    assert [r[0] for r in df.select(C.is_finite("x")).collect()] == [False, False, False, False, True]
    assert [r[0] for r in df.select(C.nan_to_null("x")).collect()][:2] == [None, None]


def test_row_mean_needs_every_score(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (1.0, None, 3.0), (0.0, 0.0, 0.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(C.row_mean(["a", "b", "c"])).collect()] == [2.0, None, 0.0]


def test_hash_split_is_stable(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    a = {r.k: r.t for r in df.select("k", C.hash_split_is_test("k").alias("t")).collect()}
    b = {r.k: r.t for r in df.repartition(7).select("k", C.hash_split_is_test("k").alias("t")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.07 < share < 0.13


def test_settings_scale_with_the_input():
    from edupanel.session import settings_for_input

    small = settings_for_input(1 << 20)
    big = settings_for_input(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == "20000"
