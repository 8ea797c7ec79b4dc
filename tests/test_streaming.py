import datetime as dt
import os

from pyspark.sql import functions as F

from edupanel.streaming import ingest

UTC = dt.timezone.utc


def _exam_rows(spark):
    # Made-up candidates: repeats, a late copy, a NaN score, other cities.
    base = dict(NU_ANO=2016, NU_IDADE=20, TP_SEXO="F", TP_COR_RACA=1, CO_ESCOLA=None, SG_UF_RESIDENCIA="PE",
                CO_MUNICIPIO_RESIDENCIA=2611606, NU_NOTA_CN=500.0, NU_NOTA_CH=500.0, NU_NOTA_LC=500.0,
                NU_NOTA_MT=500.0, NU_NOTA_REDACAO=600.0)
    rows = []
    for i in range(30):
        r = dict(base, NU_INSCRICAO=i, NO_MUNICIPIO_RESIDENCIA="Recife" if i % 5 else "RECIFE",
                 NU_IDADE=18 + i, NU_NOTA_MT=400.0 + i, loaded_at=dt.datetime(2017, 1 + i % 6, 10, tzinfo=UTC))
        rows.append(r)
    rows.append(dict(rows[3]))
    late = dict(rows[7])
    rows.append(late)
    rows[8]["NU_NOTA_CN"] = float("nan")
    cols = ["NU_INSCRICAO", "NU_ANO", "NU_IDADE", "TP_SEXO", "TP_COR_RACA", "CO_MUNICIPIO_RESIDENCIA",
            "NO_MUNICIPIO_RESIDENCIA", "SG_UF_RESIDENCIA", "CO_ESCOLA", "NU_NOTA_CN", "NU_NOTA_CH", "NU_NOTA_LC",
            "NU_NOTA_MT", "NU_NOTA_REDACAO", "loaded_at"]
    schema = ("NU_INSCRICAO long, NU_ANO int, NU_IDADE int, TP_SEXO string, TP_COR_RACA int, CO_MUNICIPIO_RESIDENCIA int, "
              "NO_MUNICIPIO_RESIDENCIA string, SG_UF_RESIDENCIA string, CO_ESCOLA long, NU_NOTA_CN double, NU_NOTA_CH double, "
              "NU_NOTA_LC double, NU_NOTA_MT double, NU_NOTA_REDACAO double, loaded_at timestamp")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _drop(df, folder, months):
    for i, m in enumerate(months):
        part = df.filter(F.month("loaded_at") == m)
        out = f"{folder}/load-{m:02d}"
        part.coalesce(1).write.mode("overwrite").parquet(out + "_tmp")
        for name in os.listdir(out + "_tmp"):
            if name.endswith(".parquet"):
                target = f"{folder}/{m:02d}.parquet"
                os.replace(f"{out}_tmp/{name}", target)
                os.utime(target, (1000 + m, 1000 + m))


def test_incremental_ingest_resumes_without_duplicates(spark, tmp_path):
    df = _exam_rows(spark)
    live = str(tmp_path / "live")
    os.makedirs(live)
    _drop(df, live, [1, 2, 3])
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ingest.exam_incremental_ingest(ingest.read_drops(spark, live, df.schema, 1), target, ckpt)
    _drop(df, live, [4, 5, 6])
    out = ingest.exam_incremental_ingest(ingest.read_drops(spark, live, df.schema, 2), target, ckpt).collect()
    ids = sorted(r.NU_INSCRICAO for r in out)
    assert ids == [i for i in range(30) if i % 5]
    assert [r.NU_NOTA_CN for r in out if r.NU_INSCRICAO == 8] == [None]


def test_cohort_means_equal_batch(spark, tmp_path):
    df = _exam_rows(spark)
    live = str(tmp_path / "live")
    os.makedirs(live)
    _drop(df, live, [1, 2, 3, 4, 5, 6])
    got = ingest.exam_stream_cohort_means(ingest.read_drops(spark, live, df.schema, 2), str(tmp_path / "m"), str(tmp_path / "c")).collect()
    city = df.dropDuplicates(["NU_INSCRICAO"]).filter("NO_MUNICIPIO_RESIDENCIA = 'Recife' AND NOT isnan(NU_NOTA_CN)")
    city = city.filter(F.col("NU_IDADE").between(15, 59))
    expect = {}
    for r in city.collect():
        mean = (r.NU_NOTA_CN + r.NU_NOTA_CH + r.NU_NOTA_LC + r.NU_NOTA_MT + r.NU_NOTA_REDACAO) / 5
        band = "Jovem" if r.NU_IDADE <= 29 else "Adulto"
        expect.setdefault((r.NU_ANO, band), []).append(mean)
    assert {(r.NU_ANO, r.jovem): (r.candidates, round(r.x, 9)) for r in got} == {
        k: (len(v), round(sum(v) / len(v), 9)) for k, v in expect.items()
    }
