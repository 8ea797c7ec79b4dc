"""Structured Streaming jobs over load drops.

Loads arrive as files in a drop folder; each job reads them as a stream in
file order and keeps its state in the checkpoint folder, so a stopped job
resumes where it left off without writing a row twice.  Every job's result
is independent of how the loads are cut into micro-batches:

* ingest jobs keep the first copy of each key (copies are identical) with a
  stateful ``dropDuplicates`` and no watermark, so a row is never dropped for
  being late; the file sink commits each batch exactly once;
* the cohort means keep per-group sums and counts (a streaming aggregation)
  after the same de-duplication, and rewrite the small result each batch;
* the census panel keeps, per school and year, the latest version seen so
  far (a streaming ``max_by`` in update mode); each batch's changed versions
  are written under the batch id, so a replayed batch overwrites itself.

State grows with the number of keys; set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider on
large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupanel import presets
from edupanel.functions.columns import nan_to_null
from edupanel.operators.cohorts import exam_cohort
from edupanel.operators.dedup import CENSUS_KEY, LOAD_TIME, latest_per_key
from edupanel.operators.indicators import indicator_panel, with_facility_indicators


def read_drops(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet load files of a drop folder, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_new_keys(
    stream: DataFrame,
    key: Sequence[str],
    target: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Append each key's first arriving row to a Parquet table, exactly once."""
    deduped = stream.dropDuplicates(list(key))
    writer = deduped.writeStream.format("parquet").outputMode("append").option("path", target)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run_to_end(writer, checkpoint)


def staged_student_rows(stream: DataFrame) -> DataFrame:
    """Assessment rows in staged form: ten used columns, ``ano`` and the load time."""
    return stream.select(
        *[nan_to_null(c).alias(c) if c == "PROFICIENCIA_MT" else F.col(c) for c in presets.STUDENT_COLUMNS],
        F.col("ID_PROVA_BRASIL").alias("ano"),
        "loaded_at",
    )


def assessment_stream_ingest(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Stage assessment rows from a stream, each student once, partitioned by year."""
    append_new_keys(staged_student_rows(stream), ["ID_ALUNO"], target, checkpoint, ["ano"])
    spark = stream.sparkSession
    out = spark.read.parquet(target)
    return out.select(*presets.STUDENT_COLUMNS, F.col("ano").cast("int").alias("ano"), "loaded_at")


EXAM_EXTRACT_COLUMNS = ("NU_ANO", "NU_IDADE", "TP_SEXO", "TP_COR_RACA", "CO_ESCOLA") + presets.SCORE_COLUMNS


def city_exam_stream(
    stream: DataFrame,
    name: str = presets.CITY_NAME,
    years: Sequence[int] = presets.EXAM_YEARS,
) -> DataFrame:
    return stream.filter((F.col("NO_MUNICIPIO_RESIDENCIA") == F.lit(name)) & F.col("NU_ANO").isin(list(years)))


def exam_incremental_ingest(stream: DataFrame, target: str, checkpoint: str, name: str = presets.CITY_NAME) -> DataFrame:
    """Append a city's new exam registrations from a stream, each once."""
    rows = city_exam_stream(stream, name).select(
        "NU_INSCRICAO",
        "loaded_at",
        *[nan_to_null(c).alias(c) if c in presets.SCORE_COLUMNS else F.col(c) for c in EXAM_EXTRACT_COLUMNS],
    )
    append_new_keys(rows, ["NU_INSCRICAO"], target, checkpoint)
    return stream.sparkSession.read.parquet(target).select("NU_INSCRICAO", "loaded_at", *EXAM_EXTRACT_COLUMNS)


def _overwrite_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def exam_stream_cohort_means(stream: DataFrame, target: str, checkpoint: str, name: str = presets.CITY_NAME) -> DataFrame:
    """Keep a city's candidates and mean composite score per exam year and age
    band current as rows stream in; each registration counts once."""
    city = city_exam_stream(stream, name).dropDuplicates(["NU_INSCRICAO"])
    cohort = exam_cohort(city, municipality_name=None, dedupe=False)
    sums = cohort.groupBy("NU_ANO", "jovem").agg(F.count(F.lit(1)).alias("candidates"), F.sum("nota_media").alias("_sum"))
    writer = sums.writeStream.outputMode("complete").foreachBatch(_overwrite_result(target))
    _run_to_end(writer, checkpoint)
    out = stream.sparkSession.read.parquet(target)
    return out.select("NU_ANO", "jovem", "candidates", (F.col("_sum") / F.col("candidates")).alias("x"))


def _append_batch_versions(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def census_stream_versions(stream: DataFrame, versions: str, checkpoint: str) -> None:
    """Track the latest version of each school-year across batches; write the
    versions that changed in each batch under its batch id."""
    values = [c for c in stream.columns if c not in CENSUS_KEY]
    latest = stream.groupBy(*CENSUS_KEY).agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col(LOAD_TIME)).alias("_v"))
    flat = latest.select(*CENSUS_KEY, *[F.col(f"_v.{c}").alias(c) for c in values])
    writer = flat.writeStream.outputMode("update").foreachBatch(_append_batch_versions(versions))
    _run_to_end(writer, checkpoint)


def census_stream_indicator_panel(
    stream: DataFrame,
    versions: str,
    checkpoint: str,
    municipality: int = presets.CITY_CODE,
) -> DataFrame:
    """The city's yearly facility panel over the latest version of every
    school-year seen by the stream so far."""
    census_stream_versions(stream, versions, checkpoint)
    spark = stream.sparkSession
    seen = spark.read.schema(stream.schema).parquet(versions)
    current = latest_per_key(seen.select(*stream.columns), CENSUS_KEY, LOAD_TIME)
    city = with_facility_indicators(current.filter(F.col("CO_MUNICIPIO") == municipality))
    return indicator_panel(city, presets.REPORT_INDICATORS, "NU_ANO_CENSO")
