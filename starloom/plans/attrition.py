"""Attrition model: score each employee's chance of having left.

Features come from the warehouse: tenure, number of department moves and
salary adjustments, pay cuts, the latest salary change and the department
(one-hot).  The label is the staged active flag (0 = left); employees whose
flag is NULL are scored but not trained on.  A logistic regression from Spark
ML trains on a deterministic split of employees and reports held-out AUC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans import hr
from starloom.session import scratch_dir
from starloom.sources.staging import read_staging

FEATURES = ["tenure_years", "moves", "adjustments", "pay_cuts", "last_change_pct"]


def employee_features(staging: dict, as_of=hr.DEFAULT_AS_OF) -> DataFrame:
    emp = staging["stg_employees"]
    as_of = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))
    moves = staging["stg_department_changes"].groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("moves"))
    hist = staging["stg_salary_history"]
    salaries = hr.salary_corrected(emp, hist)
    w_prev = F.lag("new_salary").over(Window.partitionBy("employee_id").orderBy("history_id"))
    steps = hist.withColumn("__prev", w_prev).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("adjustments"),
        F.count_if(F.col("new_salary") < F.col("__prev")).alias("pay_cuts"))
    base = emp.select("employee_id", "hire_date", "active", "department")
    feats = (base.join(moves, "employee_id", "left").join(steps, "employee_id", "left")
             .join(salaries.select("employee_id", "salary", "previous_salary"), "employee_id"))
    pct = F.when(F.col("previous_salary") > 0,
                 (F.col("salary") - F.col("previous_salary")) / F.col("previous_salary")).otherwise(0.0)
    return feats.select(
        "employee_id", hr.division_of("department").alias("division"),
        (F.datediff(as_of, F.col("hire_date")) / 365.25).cast("double").alias("tenure_years"),
        F.coalesce("moves", F.lit(0)).cast("double").alias("moves"),
        F.coalesce("adjustments", F.lit(0)).cast("double").alias("adjustments"),
        F.coalesce("pay_cuts", F.lit(0)).cast("double").alias("pay_cuts"),
        pct.cast("double").alias("last_change_pct"),
        F.when(F.col("active") == 0, 1.0).when(F.col("active") == 1, 0.0).alias("label"))


def train_attrition_model(features: DataFrame, holdout_fraction: float = 0.25):
    """Fit the pipeline on a hash split of employees; returns (model, held-out AUC)."""
    indexer = StringIndexer(inputCol="division", outputCol="division_idx", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["division_idx"], outputCols=["division_vec"])
    assembler = VectorAssembler(inputCols=FEATURES + ["division_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    pipeline = Pipeline(stages=[indexer, encoder, assembler, lr])
    labelled = features.where(F.col("label").isNotNull())
    bucket = F.pmod(F.xxhash64("employee_id"), F.lit(1000)) < int(holdout_fraction * 1000)
    train, test = labelled.where(~bucket), labelled.where(bucket)
    # A fitted model holds on to its session, which tasks can't always be sent; a stored one doesn't.
    path = scratch_dir(features.sparkSession, "attrition-model")
    pipeline.fit(train).write().save(path)
    model = PipelineModel.load(path)
    auc = None
    if test.where(F.col("label") == 1).limit(1).count() and test.where(F.col("label") == 0).limit(1).count():
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return model, auc


def employee_attrition_model(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Train on the staged workforce and score every employee."""
    staging = {t: read_staging(spark, staging_dir, t)
               for t in ("stg_employees", "stg_department_changes", "stg_salary_history")}
    feats = employee_features(staging)
    model, auc = train_attrition_model(feats)
    scored = model.transform(feats)
    return scored.select(
        "employee_id", "division", *FEATURES, F.col("label").cast("tinyint").alias("left_company"),
        vector_to_array("probability")[1].alias("attrition_score"),
        F.lit(auc).cast("double").alias("holdout_auc"))
