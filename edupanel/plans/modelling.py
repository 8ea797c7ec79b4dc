"""Models of maths proficiency on school facilities.

The least-squares jobs never move student rows to the driver: students are
aggregated per school, year (and side of the hold-out, or state) into
count, label sum and label square sum; because the features belong to the
school, the Gram matrix of those weighted rows equals the student-level one.
Only the 7x7 matrix reaches the driver.  Predictions and scores are native
column expressions over the rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel import presets
from edupanel.functions.columns import hash_split_is_test, is_finite
from edupanel.operators import regression as ols
from edupanel.operators.multilevel import nested_random_intercepts
from edupanel.plans.linkage import current_schools, regression_rows, students
from edupanel.session import run_dir
from edupanel.sources import sinks

log = logging.getLogger(__name__)
FEATURES = list(presets.REGRESSION_FEATURES)


def _school_year_label_sums(spark: SparkSession, data_dir: str, group_cols: Sequence[str], municipality: int | None) -> DataFrame:
    """Students with a finite target aggregated per school, year and
    ``group_cols``, joined to the school's current features (all present)."""
    pupils = students(spark, data_dir, municipality).filter(is_finite(presets.REGRESSION_TARGET))
    pupils = pupils.withColumn("is_test", hash_split_is_test("ID_ALUNO"))
    sums = pupils.groupBy("ID_ESCOLA", "ID_PROVA_BRASIL", *group_cols).agg(
        F.count(F.lit(1)).alias("w"),
        F.sum(presets.REGRESSION_TARGET).alias("y_sum"),
        F.sum(F.col(presets.REGRESSION_TARGET) * F.col(presets.REGRESSION_TARGET)).alias("y_sq"),
    )
    schools = current_schools(spark, data_dir, FEATURES, municipality)
    for f in FEATURES:
        schools = schools.filter(F.col(f).isNotNull())
    return sums.join(
        schools,
        (sums.ID_ESCOLA == schools.CO_ENTIDADE) & (sums.ID_PROVA_BRASIL == schools.NU_ANO_CENSO),
        "inner",
    )


def split_grams(spark: SparkSession, data_dir: str, municipality: int | None = presets.CITY_CODE) -> dict[bool, dict]:
    """Gram statistics of the training (False) and test (True) rows, from one
    aggregation over students pre-summed per school, year and side."""
    sums = _school_year_label_sums(spark, data_dir, ["is_test"], municipality)
    gram = ols.gram_aggregate(sums, FEATURES, weight="w", label_sum="y_sum", label_square_sum="y_sq", group_cols=["is_test"])
    return {bool(r["is_test"]): r.asDict() for r in gram.collect()}


def fit_training_rows(
    spark: SparkSession, data_dir: str, municipality: int | None = presets.CITY_CODE, allow_singular: bool = False
) -> dict:
    """Least-squares fit on the training side of the hold-out split
    (minimum-norm coefficients for a singular design when allowed)."""
    return fit_split(split_grams(spark, data_dir, municipality), allow_singular)


def fit_split(grams: dict[bool, dict], allow_singular: bool = False) -> dict:
    if False not in grams:
        raise ols.SingularDesignError("no training rows to fit")
    fit = ols.solve_normal_equations(grams[False], len(FEATURES), allow_singular=allow_singular, names=FEATURES)
    n_test, r2 = ols.r2_from_gram(grams.get(True), fit["beta"])
    return {**fit, "n_train": fit["n"], "n_test": n_test, "test_r2": r2}


def ols_predict(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """Prediction of every regression row (both sides) from the training fit.

    Predictions are defined for a singular design too (the minimum-norm fit)."""
    fit = fit_training_rows(spark, data_dir, municipality, allow_singular=True)
    rows = regression_rows(spark, data_dir, municipality)
    return rows.select("ID_ALUNO", "is_test", "label", ols.linear_prediction(FEATURES, fit["beta"]).alias("prediction"))


def _r2_table(spark: SparkSession, fit: dict) -> DataFrame:
    return spark.createDataFrame([(fit["n_train"], fit["n_test"], fit["test_r2"])], "n_train long, n_test long, r2 double")


def regression_test_r2(spark: SparkSession, data_dir: str, municipality: int = presets.CITY_CODE) -> DataFrame:
    """Coefficient of determination of the training fit on the held-out rows
    (SST around the test rows' mean; NULL below two test rows).  A singular
    design is scored with its minimum-norm fit."""
    return _r2_table(spark, fit_training_rows(spark, data_dir, municipality, allow_singular=True))


def proficiency_regression_report(
    spark: SparkSession,
    data_dir: str,
    municipality: int = presets.CITY_CODE,
    out_dir: str | None = None,
) -> DataFrame:
    """Coefficient table of the city regression fitted on the training rows:
    coefficient (4 places), standard error, t and a two-sided p-value with
    n - 1 degrees of freedom (3 places).  The test-row R-squared is logged
    and written beside the table.  A singular design raises
    ``SingularDesignError``."""
    fit = fit_training_rows(spark, data_dir, municipality)
    table = ols.coefficient_table(spark, FEATURES, fit, p_value_df=fit["n"] - 1, coefficient_digits=4, other_digits=3)
    out = out_dir or run_dir(spark, "proficiency_regression_report")
    sinks.write_parquet(_r2_table(spark, fit), f"{out}/test_r2")
    log.info("test rows: %s, R-squared: %s", fit["n_test"], fit["test_r2"])
    return sinks.write_parquet(table, f"{out}/coefficients")


def national_fit(spark: SparkSession, data_dir: str) -> dict:
    sums = _school_year_label_sums(spark, data_dir, [], None)
    gram = ols.gram_aggregate(sums, FEATURES, weight="w", label_sum="y_sum", label_square_sum="y_sq")
    return ols.solve_normal_equations(ols.collect_gram(gram), len(FEATURES), names=FEATURES)


def regression_national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility regression over every linked student of the country:
    coefficients, standard errors, t values and p-values (n - 7 degrees of
    freedom).  A singular design raises ``SingularDesignError``."""
    return ols.coefficient_table(spark, FEATURES, national_fit(spark, data_dir))


def regression_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares fit per student state; states with 7 rows or fewer
    or a singular design give no rows."""
    sums = _school_year_label_sums(spark, data_dir, ["ID_UF"], None)
    gram = ols.gram_aggregate(sums, FEATURES, weight="w", label_sum="y_sum", label_square_sum="y_sq", group_cols=["ID_UF"])
    return ols.fit_per_group(gram, ["ID_UF"], FEATURES)


def ols_fit_iterative(spark: SparkSession, data_dir: str, max_iter: int = 500, tol: float = 1e-12) -> DataFrame:
    """The national facility regression fitted by L-BFGS (one distributed
    pass per iteration) on school-year rows weighted by their student count,
    whose minimiser is the student-level least-squares solution."""
    sums = _school_year_label_sums(spark, data_dir, [], None).withColumn("y_mean", F.col("y_sum") / F.col("w"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        sums.select(*[F.col(f).cast("double").alias(f) for f in FEATURES], "y_mean", F.col("w").cast("double").alias("w"))
    )
    model = LinearRegression(
        featuresCol="features",
        labelCol="y_mean",
        weightCol="w",
        solver="l-bfgs",
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
    ).fit(assembled)
    iterations = int(model.summary.totalIterations)
    if iterations >= max_iter:
        raise RuntimeError(f"the fit did not converge in {max_iter} iterations")
    rows = [(ols.INTERCEPT, float(model.intercept), iterations)]
    rows += [(f, float(c), iterations) for f, c in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double, iterations int")


def _tree_input(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = regression_rows(spark, data_dir, None)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _model_report(model, data: DataFrame, name: str) -> DataFrame:
    """Feature importances with the test-row fit of a tree model."""
    scored = model.transform(data.filter(F.col("is_test")))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col("label") - F.col("prediction")) ** 2).alias("sse"),
        F.var_pop("label").alias("var"),
    ).first()
    n_test = int(stats["n_test"])
    r2 = None if n_test < 2 or not stats["var"] else 1.0 - stats["sse"] / (stats["var"] * n_test)
    rmse = None if n_test == 0 else (stats["sse"] / n_test) ** 0.5
    importances = model.featureImportances.toArray()
    spark = data.sparkSession
    rows = [(name, f, float(importances[i]), n_test, r2, rmse) for i, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, n_test long, test_r2 double, test_rmse double")


def proficiency_tree_model(spark: SparkSession, data_dir: str, max_depth: int = 5, seed: int = presets.SPLIT_SEED) -> DataFrame:
    """Decision tree of proficiency on the six facilities, trained on the
    training rows of every linked student; reports feature importances and
    the held-out R-squared and RMSE."""
    data = _tree_input(spark, data_dir).persist()
    try:
        tree = DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth, seed=seed)
        model = Pipeline(stages=[tree]).fit(data.filter(~F.col("is_test"))).stages[-1]
        return _model_report(model, data, "decision_tree")
    finally:
        data.unpersist()


def proficiency_forest_model(
    spark: SparkSession, data_dir: str, num_trees: int = 50, max_depth: int = 5, seed: int = presets.SPLIT_SEED
) -> DataFrame:
    """Random forest of proficiency on the six facilities, trained on the
    training rows of every linked student; reports feature importances and
    the held-out R-squared and RMSE."""
    data = _tree_input(spark, data_dir).persist()
    try:
        forest = RandomForestRegressor(
            featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth, seed=seed
        )
        model = forest.fit(data.filter(~F.col("is_test")))
        return _model_report(model, data, "random_forest")
    finally:
        data.unpersist()


def school_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchical model of maths proficiency: school facilities as fixed
    effects, schools nested in municipalities as random intercepts.

    Two stages: the facility coefficients are the national least-squares fit
    (from the Gram aggregate); the students' residuals then get nested
    random intercepts by moments with empirical-Bayes shrinkage.  One row per
    school: students, mean proficiency, the facility (fixed) part, the
    municipality and school effects, the fitted school mean and the variance
    components.  Written to the shared folder and returned.
    """
    fit = national_fit(spark, data_dir)
    rows = regression_rows(spark, data_dir, None)
    fixed = ols.linear_prediction(FEATURES, fit["beta"])
    resid = rows.select("ID_MUNICIPIO", "ID_ESCOLA", "label", fixed.alias("_fixed"), (F.col("label") - fixed).alias("_resid"))
    effects = nested_random_intercepts(resid, "_resid", "ID_MUNICIPIO", "ID_ESCOLA", extra_means=["label", "_fixed"])
    out = effects.withColumnsRenamed({"label": "mean_mt", "_fixed": "fixed_mt"}).select(
        "ID_MUNICIPIO",
        "ID_ESCOLA",
        F.col("n").alias("students"),
        "mean_mt",
        "fixed_mt",
        F.col("group_effect").alias("municipality_effect"),
        F.col("unit_effect").alias("school_effect"),
        (F.col("fixed_mt") + F.col("grand_mean") + F.col("group_effect") + F.col("unit_effect")).alias("predicted_mt"),
        F.col("sigma2").alias("sigma2_student"),
        F.col("tau2_unit").alias("tau2_school"),
        F.col("tau2_group").alias("tau2_municipality"),
    )
    return sinks.write_parquet(out, run_dir(spark, "school_effects_model"))
