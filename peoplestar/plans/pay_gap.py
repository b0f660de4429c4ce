"""Pay of each gender against what comparable colleagues earn."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplestar.functions import business_key, ratio
from peoplestar.session import stored

_CATEGORIES = ("department_id", "job_grade", "region")


def _solve(products: dict[tuple[str, str], float]) -> list[tuple[str, float]]:
    """Least-squares coefficients from the summed products of all pairs of inputs and of each input with the pay.

    Categories add up to the constant, and some may always occur together. The
    pseudo-inverse still gives the one set of fitted values.
    """
    names = sorted({a for a, _ in products})
    squares = np.array([[products.get((a, b), 0.0) for b in names] for a in names]).reshape(len(names), len(names))
    scale = 1 / np.sqrt(np.where(np.diag(squares) > 0, np.diag(squares), 1))
    pay = np.array([products[a, "pay"] for a in names]) * scale
    solution = scale * (np.linalg.pinv(squares * np.outer(scale, scale), rcond=1e-10, hermitian=True) @ pay)
    return list(zip(names, solution.tolist(), strict=True))


def like_for_like_pay_gap(master: DataFrame) -> DataFrame:
    """Mean pay per department and gender, beside what colleagues of equal department, grade, region and service earn.

    Expected pay comes from one linear regression over all employed people, which leaves
    gender out. Spark sums the products that it needs, so the driver only gets one row per pair of
    departments, grades and regions, however many people there are.
    """
    employed = F.col("termination_date").isNull() | (F.col("termination_date") > F.col("load_date"))
    people = master.where(employed & (F.col("base_salary_usd") > 0) & F.col("years_of_service").isNotNull())
    alike = stored(people.groupBy(
        business_key("department").alias("department_id"), business_key("gender").alias("gender"), business_key("job_grade").alias("job_grade"),
        business_key("region").alias("region"), F.col("years_of_service").cast("double").alias("years")).agg(
        F.count(F.lit(1)).alias("people"), F.sum("base_salary_usd").cast("double").alias("pay")), "alike")

    def term(name: Column, value: Column) -> Column:
        return F.struct(name.alias("name"), value.alias("value"))

    one = F.lit(1.0)
    # A missing value has a name without "=", which no text has.
    inputs = F.array(term(F.lit("constant"), one), term(F.lit("years"), F.col("years")),
                     *[term(F.concat_ws("=", F.lit(c), F.col(c)), one) for c in _CATEGORIES])
    with_pay = F.concat(inputs, F.array(term(F.lit("pay"), F.col("pay") / F.col("people"))))
    pairs = F.flatten(F.transform(inputs, lambda a: F.transform(with_pay, lambda b: F.struct(
        a["name"].alias("a"), b["name"].alias("b"), (F.col("people") * a["value"] * b["value"]).alias("product")))))
    products = alike.select(F.inline(pairs)).groupBy("a", "b").agg(F.sum("product").alias("product"))
    weights = master.sparkSession.createDataFrame(_solve({(r.a, r.b): r["product"] for r in products.collect()}), "name string, weight double")

    expected = alike.select("department_id", "gender", F.col("people").alias("_people"), F.inline(inputs)).join(weights, "name").groupBy(
        "department_id", "gender").agg(F.sum(F.col("_people") * F.col("value") * F.col("weight")).alias("_expected"))
    paid = alike.groupBy(F.col("department_id").alias("_department"), F.col("gender").alias("_gender")).agg(
        F.sum("people").alias("employees"), F.sum("pay").alias("_pay"))
    same = F.col("_department").eqNullSafe(F.col("department_id")) & F.col("_gender").eqNullSafe(F.col("gender"))
    means = paid.join(expected, same).select("department_id", "gender", "employees", ratio("_pay", "employees").alias("mean_salary"),
                                             ratio("_expected", "employees").alias("expected_salary"))
    return means.withColumn("pay_ratio", F.when(F.col("expected_salary") > 0, ratio("mean_salary", "expected_salary")))
