"""Attrition risk model: probability that an active employee leaves within twelve months.

Training rows are the employees active in an earlier extract load; the label
is whether the latest extract shows them leaving within twelve months of that
load. Features are job attributes known at the load (department, grade,
region, employment type, tenure, pay and the supplied risk score); protected
attributes (gender, ethnicity, age) are deliberately left out. The model is a
Spark ML pipeline (indexing, one-hot encoding, imputation, logistic
regression), trained and applied on the cluster.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplestar.functions import business_key

CATEGORICAL = ["department", "job_grade", "region", "employment_type"]
NUMERIC = [
    "tenure_years", "log_tenure", "base_salary", "bonus_pct", "risk_score", "risk_missing",
    "has_manager",
]
HORIZON_MONTHS = 12


def features(rows: DataFrame) -> DataFrame:
    """Model features of accepted extract rows, as of each row's load date."""
    score = F.col("attrition_risk_score")
    tenure = F.datediff("load_date", "hire_date") / 365.25
    return rows.select(
        "employee_id",
        "load_date",
        *[F.coalesce(business_key(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        tenure.alias("tenure_years"),
        F.log1p(F.greatest(tenure, F.lit(0.0))).alias("log_tenure"),
        F.col("base_salary_usd").cast("double").alias("base_salary"),
        F.col("bonus_pct").cast("double").alias("bonus_pct"),
        F.when(score.between(0, 100), score.cast("double")).alias("risk_score"),
        (~F.coalesce(score.between(0, 100), F.lit(False))).cast("double").alias("risk_missing"),
        F.col("manager_id").isNotNull().cast("double").alias("has_manager"),
    )


def active_on_load(accepted: DataFrame, load_date: dt.date) -> DataFrame:
    """Accepted rows of ``load_date`` for people employed on that date."""
    return accepted.where(
        (F.col("load_date") == F.lit(load_date))
        & (F.col("status") == "Active")
        & (F.col("termination_date").isNull() | (F.col("termination_date") > F.col("load_date")))
    )


def labelled(accepted: DataFrame, master: DataFrame, train_load: dt.date) -> DataFrame:
    """Training rows: active at ``train_load``, labelled by leaving within the horizon.

    People missing from the latest extract have no known outcome and are left out.
    """
    outcome = master.select(F.col("employee_id").alias("_eid"), F.col("termination_date").alias("_term"))
    end = F.add_months(F.lit(train_load), HORIZON_MONTHS)
    left = F.col("_term").isNotNull() & (F.col("_term") > F.lit(train_load)) & (F.col("_term") <= end)
    rows = features(active_on_load(accepted, train_load))
    return rows.join(outcome, rows["employee_id"] == outcome["_eid"]).select(
        *rows.columns, left.cast("double").alias("label")
    )


def pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


@dataclass(frozen=True)
class TrainedModel:
    model: PipelineModel
    train_load: dt.date


def train(accepted: DataFrame, master: DataFrame, train_load: dt.date) -> TrainedModel:
    return TrainedModel(pipeline().fit(labelled(accepted, master, train_load)), train_load)


def score(model: TrainedModel, rows: DataFrame) -> DataFrame:
    """Leave probability for each row of ``rows`` (accepted extract rows)."""
    scored = model.model.transform(features(rows))
    return scored.select(
        "employee_id",
        F.col("load_date").alias("as_of_load"),
        "department",
        "job_grade",
        vector_to_array("probability")[1].alias("leave_probability"),
    )


def held_out_auc(accepted: DataFrame, master: DataFrame, train_load: dt.date,
                 seed: int = 7, test_fraction: float = 0.3) -> float:
    """Area under the ROC curve on a held-out split of the labelled rows."""
    data = labelled(accepted, master, train_load)
    train_rows, test_rows = data.randomSplit([1 - test_fraction, test_fraction], seed)
    model = pipeline().fit(train_rows)
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(test_rows))


def latest_trainable_load(accepted: DataFrame) -> dt.date:
    """Most recent load whose twelve-month outcome is covered by the latest extract."""
    loads = accepted.select("load_date").distinct()
    bound = loads.agg(F.add_months(F.max("load_date"), -HORIZON_MONTHS)).scalar()
    return loads.where(F.col("load_date") <= bound).agg(F.max("load_date")).first()[0]


def attrition_risk_scores(accepted: DataFrame, master: DataFrame) -> DataFrame:
    """Train on the latest fully observed load and score everyone active in the latest load."""
    train_load = latest_trainable_load(accepted)
    if train_load is None:
        raise ValueError("no extract load is twelve months older than the latest one")
    model = train(accepted, master, train_load)
    latest = master.agg(F.max("load_date")).first()[0]
    return score(model, active_on_load(master, latest))
