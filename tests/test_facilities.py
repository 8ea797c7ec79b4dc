import pytest
from helpers import assert_same_rows

from edupanel.plans import facilities as fa

CASES = [
    (fa.facility_indicator_report, fa.FACILITY_SHARE_BY_YEAR_SQL),
    (fa.indicator_by_year, fa.INTERNET_SHARE_BY_YEAR_SQL),
    (fa.all_facilities_share, fa.FACILITY_COUNT_SHARE_SQL),
    (fa.indicator_panel_by_municipality, fa.FACILITY_SHARE_BY_MUNICIPALITY_SQL),
    (fa.indicator_panel_by_state, fa.FACILITY_SHARE_BY_STATE_SQL),
    (fa.indicator_panel_nonnull_total, fa.FACILITY_SHARE_OF_REPORTING_SCHOOLS_SQL),
    (fa.indicator_change_by_municipality, fa.INTERNET_SHARE_CHANGE_SQL),
    (fa.indicator_trend_series, fa.FACILITY_TREND_POINTS_SQL),
    (fa.facility_index_distribution_by_municipality, fa.FACILITY_INDEX_COUNTS_BY_MUNICIPALITY_SQL),
    (fa.census_missingness_by_year, fa.FLAG_MISSINGNESS_BY_YEAR_SQL),
    (fa.cast_columns, fa.REGRESSION_FLAGS_AS_DOUBLES_SQL),
    (fa.facility_panel_rollup, fa.FACILITY_SHARE_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def test_panel_laws(spark, odd_dir):
    panel = fa.facility_indicator_report(spark, odd_dir).collect()
    assert panel
    for r in panel:
        assert 0 <= r.contagem <= r.total


def test_shares_sum_to_total(spark, odd_dir):
    rows = fa.all_facilities_share(spark, odd_dir).collect()
    per_year = {}
    for r in rows:
        per_year.setdefault(r.ano, []).append(r)
    for year_rows in per_year.values():
        assert len(year_rows) == 9
        assert sum(r.schools for r in year_rows) == year_rows[0].total


def test_change_is_ordered(spark, sf_small):
    rows = fa.indicator_change_by_municipality(spark, sf_small).collect()
    changes = [r.change for r in rows]
    assert changes == sorted(changes, reverse=True)


def test_rollup_levels_agree_with_the_single_level_panels(spark, sf_small):
    rollup = fa.facility_panel_rollup(spark, sf_small)
    by_state = {(r.CO_UF, r.indicador, r.ano): (r.contagem, r.total) for r in fa.indicator_panel_by_state(spark, sf_small).collect()}
    got = {(r.CO_UF, r.indicador, r.ano): (r.contagem, r.total) for r in rollup.filter("level = 'state'").collect()}
    assert got == by_state
    by_city = {(r.CO_MUNICIPIO, r.indicador, r.ano): (r.contagem, r.total) for r in fa.indicator_panel_by_municipality(spark, sf_small).collect()}
    got = {(r.CO_MUNICIPIO, r.indicador, r.ano): (r.contagem, r.total) for r in rollup.filter("level = 'municipality'").collect()}
    assert got == by_city
