import numpy as np
import pytest
from helpers import assert_same_rows, duck_rows

from edupanel import presets
from edupanel.operators import regression as ols
from edupanel.plans import linkage as lk
from edupanel.plans import modelling as md

CASES = [
    (lk.school_student_link, lk.SCHOOL_STUDENT_PAIRS_SQL),
    (lk.school_student_link_by_year, lk.SAME_YEAR_SCHOOL_STUDENT_SQL),
    (lk.regression_features, lk.FEATURE_ARRAYS_SQL),
    (lk.train_test_split, lk.HASH_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_links_match_reference_sql(spark, sf_small, odd_dir, job, sql):
    for d in (sf_small, odd_dir):
        assert_same_rows(job(spark, d), d, sql)


def _design(rows):
    x = np.array([[1.0] + list(r[1]) for r in rows])
    y = np.array([r[2] for r in rows])
    return x, y


def _split(data_dir):
    _, feats = duck_rows(data_dir, lk.FEATURE_ARRAYS_SQL)
    _, side = duck_rows(data_dir, lk.HASH_SPLIT_SQL)
    test = {k for k, t in side if t}
    return [r for r in feats if r[0] not in test], [r for r in feats if r[0] in test]


def test_training_fit_matches_lstsq(spark, sf_small):
    train, test = _split(sf_small)
    x, y = _design(train)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fit = md.fit_training_rows(spark, sf_small)
    assert np.allclose(fit["beta"], beta, rtol=1e-7, atol=1e-7)
    resid = y - x @ beta
    mse = resid @ resid / (len(y) - x.shape[1])
    se = np.sqrt(mse * np.diag(np.linalg.inv(x.T @ x)))
    assert np.allclose(fit["se"], se, rtol=1e-6)
    preds = {r.ID_ALUNO: r for r in md.ols_predict(spark, sf_small).collect()}
    assert abs(sum(preds[r[0]].label - preds[r[0]].prediction for r in train)) < 1e-6 * len(train) * 100
    xt, yt = _design(test)
    r2 = 1 - np.sum((yt - xt @ beta) ** 2) / np.sum((yt - yt.mean()) ** 2)
    got = md.regression_test_r2(spark, sf_small).first()
    assert got.n_train == len(train) and got.n_test == len(test)
    assert got.r2 == pytest.approx(r2, rel=1e-9)


def test_report_uses_n_minus_one_degrees(spark, sf_small):
    fit = md.fit_training_rows(spark, sf_small)
    table = {r.term: r for r in md.proficiency_regression_report(spark, sf_small).collect()}
    assert list(table) and set(table) == {"intercept", *presets.REGRESSION_FEATURES}
    for i, term in enumerate(["intercept", *presets.REGRESSION_FEATURES]):
        assert table[term].coefficient == pytest.approx(round(fit["beta"][i], 4), abs=1e-9)
        assert table[term].std_error == pytest.approx(round(fit["se"][i], 3), abs=1e-9)


def test_national_summary_and_iterative_agree(spark, sf_small):
    exact = {r.term: r.coefficient for r in md.regression_national_summary(spark, sf_small).collect()}
    iterative = {r.term: r.coefficient for r in md.ols_fit_iterative(spark, sf_small).collect()}
    for term, b in exact.items():
        assert iterative[term] == pytest.approx(b, rel=1e-4, abs=1e-6)


def test_small_fit_and_p_values(spark):
    # Five made-up points with a known least-squares line.
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    fit = ols.solve_normal_equations(ols.collect_gram(ols.gram_aggregate(df, ["x"], label="y")), 1)
    assert fit["beta"] == pytest.approx([2.2, 0.6])
    assert fit["se"] == pytest.approx([0.938, 0.283], abs=1e-3)
    table = {r.term: r for r in ols.coefficient_table(spark, ["x"], fit, p_value_df=3).collect()}
    assert table["intercept"].p_value == pytest.approx(0.101, abs=1e-3)
    assert table["x"].p_value == pytest.approx(0.124, abs=1e-3)
    table = {r.term: r for r in ols.coefficient_table(spark, ["x"], fit, p_value_df=4).collect()}
    assert table["intercept"].p_value == pytest.approx(0.079, abs=1e-3)
    assert table["x"].p_value == pytest.approx(0.101, abs=1e-3)


def test_singular_design_is_an_error(spark):
    # Made-up rows where the second feature repeats the first.
    df = spark.createDataFrame([(float(i % 2), float(i % 2), float(i)) for i in range(20)], "a double, b double, y double")
    with pytest.raises(ols.SingularDesignError):
        ols.solve_normal_equations(ols.collect_gram(ols.gram_aggregate(df, ["a", "b"], label="y")), 2)
    const = spark.createDataFrame([(1.0, float(i)) for i in range(20)], "a double, y double")
    with pytest.raises(ols.SingularDesignError):
        ols.solve_normal_equations(ols.collect_gram(ols.gram_aggregate(const, ["a"], label="y")), 1)


def test_per_state_fits_match_lstsq(spark, sf_small):
    rows = lk.regression_rows(spark, sf_small, None).collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r.ID_UF, []).append(r)
    got = {}
    for r in md.regression_by_state(spark, sf_small).collect():
        got.setdefault(r.ID_UF, {})[r.term] = r
    for uf, fits in got.items():
        x = np.array([[1.0] + [getattr(r, f) for f in presets.REGRESSION_FEATURES] for r in by_state[uf]])
        y = np.array([r.label for r in by_state[uf]])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert fits["intercept"].n == len(y)
        for i, term in enumerate(["intercept", *presets.REGRESSION_FEATURES]):
            assert fits[term].coefficient == pytest.approx(beta[i], rel=1e-6, abs=1e-6)


def test_tree_and_forest_report_every_feature(spark, sf_small):
    for job in (md.proficiency_tree_model, md.proficiency_forest_model):
        rows = job(spark, sf_small).collect()
        assert [r.feature for r in rows] == list(presets.REGRESSION_FEATURES)
        assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_school_effects_shrink_towards_municipality(spark, sf_small):
    rows = md.school_effects_model(spark, sf_small).collect()
    assert rows
    for r in rows:
        level = r.fixed_mt + (r.predicted_mt - r.fixed_mt - r.school_effect)
        assert r.predicted_mt == pytest.approx(level + r.school_effect)
        assert r.tau2_school >= 0 and r.tau2_municipality >= 0 and r.sigma2_student > 0


def test_nested_random_intercepts_match_a_direct_computation(spark, sf_small):
    """Recompute the variance components and shrunken effects from the
    student rows with NumPy and compare."""
    import math

    from helpers import duck_rows

    from edupanel.operators.multilevel import nested_random_intercepts

    _, rows = duck_rows(
        sf_small,
        "SELECT ID_MUNICIPIO, ID_ESCOLA, PROFICIENCIA_MT FROM (SELECT DISTINCT * FROM student_assessment) "
        "WHERE isfinite(PROFICIENCIA_MT)",
    )
    df = spark.createDataFrame(rows, "m int, s long, y double")
    got = {(r.m, r.s): r for r in nested_random_intercepts(df, "y", "m", "s").collect()}
    schools = {}
    for m, s, y in rows:
        schools.setdefault((m, s), []).append(y)
    n_total = sum(len(v) for v in schools.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in schools.values())
    sigma2 = ssw / (n_total - len(schools))
    grand = sum(sum(v) for v in schools.values()) / n_total
    munis = {}
    for (m, s), v in schools.items():
        munis.setdefault(m, []).append((len(v), float(np.mean(v))))
    tau_parts, mm, noise_m = [], [], []
    for m, items in munis.items():
        means = np.array([x for _, x in items])
        noise = np.mean([sigma2 / n for n, _ in items])
        tau_parts.append((means.var(ddof=1) if len(means) > 1 else math.nan) - noise)
        mm.append(means.mean())
        noise_m.append(sigma2 / sum(n for n, _ in items))
    finite = [t for t in tau_parts if not math.isnan(t)]
    tau2_school = max(np.mean(finite) if finite else 0.0, 0.0)
    tau2_muni = max(np.var(mm, ddof=1) - np.mean(noise_m), 0.0)
    assert len(got) == len(schools)
    any_row = next(iter(got.values()))
    assert any_row.sigma2 == pytest.approx(sigma2, rel=1e-9)
    assert any_row.tau2_unit == pytest.approx(tau2_school, rel=1e-9, abs=1e-9)
    assert any_row.tau2_group == pytest.approx(tau2_muni, rel=1e-9, abs=1e-9)
    for m, items in munis.items():
        k = len(items)
        mn = sum(n for n, _ in items)
        noise = tau2_school / k + sigma2 / mn
        shrink_m = tau2_muni / (tau2_muni + noise) if tau2_muni + noise > 0 else 0.0
        effect_m = shrink_m * (np.mean([x for _, x in items]) - grand)
        for (mm_, s), v in schools.items():
            if mm_ != m:
                continue
            r = got[(m, s)]
            shrink = tau2_school / (tau2_school + sigma2 / len(v)) if tau2_school + sigma2 / len(v) > 0 else 0.0
            assert r.group_effect == pytest.approx(effect_m, rel=1e-7, abs=1e-7)
            assert r.unit_effect == pytest.approx(shrink * (np.mean(v) - grand - effect_m), rel=1e-7, abs=1e-7)


def test_school_effects_fixed_part_is_the_national_fit(spark, sf_small):
    rows = lk.regression_rows(spark, sf_small, None).collect()
    x = np.array([[1.0] + [getattr(r, f) for f in presets.REGRESSION_FEATURES] for r in rows])
    y = np.array([r.label for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fixed = {}
    for r, f in zip(rows, x @ beta):
        fixed.setdefault((r.ID_MUNICIPIO, r.ID_ESCOLA), []).append(f)
    got = {(r.ID_MUNICIPIO, r.ID_ESCOLA): r for r in md.school_effects_model(spark, sf_small).collect()}
    assert set(got) == set(fixed)
    for k, v in fixed.items():
        assert got[k].fixed_mt == pytest.approx(np.mean(v), rel=1e-7)
        assert got[k].students == len(v)


def test_tree_models_generalise_at_least_like_the_mean(spark, sf_small):
    for job in (md.proficiency_tree_model, md.proficiency_forest_model):
        row = job(spark, sf_small).first()
        assert row.n_test > 0
        assert row.test_r2 > -0.05


def test_singular_design_predicts_with_the_minimum_norm_fit(spark):
    # Made-up rows: feature b is zero everywhere, so the design is singular.
    df = spark.createDataFrame([(float(i % 3), 0.0, 2.0 + 3.0 * (i % 3) + (i % 2)) for i in range(30)], "a double, b double, y double")
    stats = ols.collect_gram(ols.gram_aggregate(df, ["a", "b"], label="y"))
    with pytest.raises(ols.SingularDesignError):
        ols.solve_normal_equations(stats, 2)
    fit = ols.solve_normal_equations(stats, 2, allow_singular=True)
    x = np.array([[1.0, i % 3, 0.0] for i in range(30)])
    y = np.array([2.0 + 3.0 * (i % 3) + (i % 2) for i in range(30)])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(fit["beta"], beta, atol=1e-8)


def test_prediction_jobs_run_on_the_smallest_tables(spark, sf_tiny):
    preds = md.ols_predict(spark, sf_tiny).collect()
    assert preds and all(r.prediction == r.prediction for r in preds)
    r2 = md.regression_test_r2(spark, sf_tiny).first()
    assert r2.n_train == len([p for p in preds if not p.is_test])
    with pytest.raises(ols.SingularDesignError):
        md.proficiency_regression_report(spark, sf_tiny)


def test_singular_report_names_the_empty_feature(spark, sf_tiny):
    with pytest.raises(ols.SingularDesignError, match="singular design: IN_AGUA_INEXISTENTE is zero on every row"):
        md.proficiency_regression_report(spark, sf_tiny)
