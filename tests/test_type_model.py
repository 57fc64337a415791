"""Type classifier: held-out quality beats the majority guess; imputation covers every target."""

from __future__ import annotations

from pyspark.sql import functions as F

from brewlake.plans import models
from brewlake.plans import type_model as ty
from brewlake.plans.profiles import accepted_values


def _data(spark, folder):
    cleaned = models.cleaned_model(models.staging_model(spark.read.parquet(f"{folder}/raw_breweries.parquet")))
    return cleaned, accepted_values(spark.read.parquet(f"{folder}/model_tests.parquet"))


def test_classifier_beats_majority(spark, sf001):
    cleaned, acc = _data(spark, sf001)
    model, train, test = ty.train_classifier(cleaned, acc)
    rows = {r["label"]: r for r in ty.evaluate(model, test).collect()}
    assert rows["all"]["support"] == test.count()
    assert rows["all"]["precision"] >= ty.majority_share(test) + 0.05
    assert sum(r["support"] for k, r in rows.items() if k != "all") == rows["all"]["support"]


def test_imputation_targets(spark, sf001):
    cleaned, acc = _data(spark, sf001)
    model, _, _ = ty.train_classifier(cleaned, acc)
    out = ty.impute_types(model, cleaned, acc)
    allowed = {r["value"] for r in acc.collect()}
    targets = cleaned.join(acc.withColumnRenamed("value", "brewery_type"), "brewery_type", "left_anti")
    got = out.collect()
    assert len(got) == targets.count()
    assert all(r["predicted_type"] in allowed and 0.0 <= r["confidence"] <= 1.0 for r in got)
    assert out.filter(F.col("predicted_type").isNull()).count() == 0
