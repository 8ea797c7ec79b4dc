"""Published yearly facility figures for the city's schools, rebuilt as rows.

Each case is (flag, counts 2015-2018, shares 2015-2018); every year has the
published number of schools, of which `count` report the facility and the
rest are split between 0 and a missing value.
"""

import pytest

from edupanel.operators.indicators import indicator_panel

YEARS = (2015, 2016, 2017, 2018)
# Schools per year in the published tables.
TOTALS = (1598, 1698, 1809, 1852)
# Published counts and shares (percent, 2 places) per year.
CASES = [
    ("IN_INTERNET", (956, 976, 969, 952), (59.82, 57.48, 53.57, 51.4)),
    ("IN_ENERGIA_INEXISTENTE", (1, 1, 0, 0), (0.06, 0.06, 0.0, 0.0)),
    ("MINIMO1_INFRA", (1026, 1049, 1033, 1043), (64.21, 61.78, 57.1, 56.32)),
    ("TODOS_INFRA", (207, 186, 186, 183), (12.95, 10.95, 10.28, 9.88)),
]


@pytest.mark.parametrize("flag,counts,shares", CASES, ids=[c[0] for c in CASES])
def test_published_shares(spark, flag, counts, shares):
    rows = []
    for year, total, count in zip(YEARS, TOTALS, counts):
        rest = total - count
        rows += [(year, 1)] * count + [(year, 0)] * (rest // 2) + [(year, None)] * (rest - rest // 2)
    df = spark.createDataFrame(rows, f"NU_ANO_CENSO int, {flag} int")
    got = {r.ano: (r.contagem, r.total, r.proporcao) for r in indicator_panel(df, [flag], "NU_ANO_CENSO").collect()}
    assert got == {y: (c, t, p) for y, c, t, p in zip(YEARS, counts, TOTALS, shares)}
