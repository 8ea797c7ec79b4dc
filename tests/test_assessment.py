import pytest
from helpers import assert_same_rows, duck_rows

from edupanel.plans import assessment as asm

CASES = [
    (asm.assessment_ingest, asm.CITY_STUDENTS_SQL),
    (asm.grade_frequency, asm.GRADE_COUNTS_SQL),
    (asm.row_index, asm.STUDENT_ROW_NUMBERS_SQL),
    (asm.join_by_position, asm.STUDENTS_BESIDE_ONES_SQL),
    (asm.preview_rows, asm.SMALLEST_SCHOOL_IDS_SQL),
    (asm.orphan_student_report, asm.ORPHAN_STUDENTS_SQL),
    (asm.proficiency_by_facility_index, asm.PROFICIENCY_BY_FACILITY_INDEX_SQL),
    (asm.class_census_ingest, asm.CITY_CLASSES_SQL),
    (asm.class_census_summary, asm.CLASSES_PER_SCHOOL_SQL),
    (asm.school_class_student_link, asm.STUDENT_CLASS_SCHOOL_SQL),
    (asm.proficiency_gap_by_facility, asm.PROFICIENCY_GAP_BY_FACILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_grade_frequency_is_sorted(spark, sf_small):
    counts = [r["count"] for r in asm.grade_frequency(spark, sf_small).collect()]
    assert counts == sorted(counts, reverse=True)


def test_row_index_survives_many_partitions(spark, sf_small):
    rows = asm.students(spark, sf_small).select("ID_ALUNO", "ID_ESCOLA", "ID_PROVA_BRASIL").repartition(13)
    from edupanel.operators.ordering import with_row_index

    got = with_row_index(rows, ["ID_ALUNO"]).orderBy("row_index").collect()
    assert [r.row_index for r in got] == list(range(len(got)))
    ids = [r.ID_ALUNO for r in got]
    assert ids == sorted(ids)


def test_median_rank_within_one_percent(spark, odd_dir):
    _, rows = duck_rows(odd_dir, asm.MEDIAN_INPUT_SQL)
    groups = {}
    for uf, ano, serie, mt in rows:
        groups.setdefault((uf, ano, serie), []).append(mt)
    out = asm.approx_median_proficiency(spark, odd_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.ID_UF, r.ano, r.ID_SERIE)])
        n = len(values)
        assert r.students == n
        ranks = [i for i, v in enumerate(values) if v == r.median_mt]
        assert ranks
        assert min(abs(i + 1 - n / 2) for i in ranks) <= max(1, 0.01 * n) + 1
