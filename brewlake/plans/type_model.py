"""Learning the brewery type from the other fields, and filling in missing or invalid types.

The model is a Spark ML pipeline: the name's words and word
pairs, hashed into a sparse presence vector, and a multinomial naive Bayes classifier is
fitted in one aggregation pass over the training rows (checkpointed first, so the fit does
not recompute the cleaned layer). Training, scoring and evaluation all run as
distributed Spark jobs; only the fitted model (a matrix of label-by-feature weights) is
kept on the driver and stored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.plans import models
from brewlake.plans.profiles import accepted_values
from brewlake.session import ensure_checkpoint_dir, new_run_path
from brewlake.sources.tables import model_tests, raw_breweries

HELD_OUT_SUFFIXES = ("e", "f")


def features(cleaned: DataFrame) -> DataFrame:
    """One text document per row: the brewery name (its words carry most of the type signal;
    website hosts mostly repeat generic words such as 'brewing' and add noise)."""
    return cleaned.withColumn("doc", F.coalesce("brewery_name", F.lit("")))


def held_out(col: str = "brewery_id"):
    c = F.col(col)
    return F.coalesce(c.endswith(HELD_OUT_SUFFIXES[0]) | c.endswith(HELD_OUT_SUFFIXES[1]), F.lit(False))


def labelled(cleaned: DataFrame, accepted: DataFrame) -> DataFrame:
    """Cleaned rows whose standardised type is one of the accepted values."""
    return features(cleaned).join(accepted.withColumnRenamed("value", "brewery_type"), "brewery_type", "left_semi")


def build_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="brewery_type", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="doc", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS tokens FROM __THIS__"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])


def with_labels(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    conv = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return conv.transform(scored)


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    """Per label: held-out support, precision and recall; plus 'all' with accuracy in both."""
    scored = with_labels(model, model.transform(test)).select(F.col("brewery_type").alias("actual"), "predicted_type")
    labels = scored.select(F.col("actual").alias("label")).distinct()
    actual = scored.groupBy(F.col("actual").alias("label")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("actual") == F.col("predicted_type")).alias("tp")
    )
    predicted = scored.groupBy(F.col("predicted_type").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    per = labels.join(actual, "label", "left").join(predicted, "label", "left").select(
        "label", F.col("support").cast("long").alias("support"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0)).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")).alias("recall"),
    )
    overall = scored.agg(
        F.lit("all").alias("label"), F.count(F.lit(1)).alias("support"),
        F.try_divide(F.count_if(F.col("actual") == F.col("predicted_type")).cast("double"), F.count(F.lit(1)).cast("double")).alias("precision"),
    ).withColumn("recall", F.col("precision"))
    return per.unionByName(overall)


def majority_share(test: DataFrame) -> float:
    counts = test.groupBy("brewery_type").agg(F.count(F.lit(1)).alias("n"))
    row = counts.agg(F.max("n").alias("top"), F.sum("n").alias("all")).collect()[0]
    return (row["top"] or 0) / row["all"] if row["all"] else 0.0


def train_classifier(cleaned: DataFrame, accepted: DataFrame):
    ensure_checkpoint_dir(cleaned.sparkSession)
    data = labelled(cleaned, accepted).select("brewery_id", "brewery_type", "doc").checkpoint()
    train = data.filter(~held_out())
    test = data.filter(held_out())
    model = build_pipeline().fit(train)
    return model, train, test


def impute_types(model: PipelineModel, cleaned: DataFrame, accepted: DataFrame) -> DataFrame:
    """A type for every cleaned row whose type is NULL or not accepted, with the model's confidence."""
    targets = features(cleaned).join(accepted.withColumnRenamed("value", "brewery_type"), "brewery_type", "left_anti")
    scored = with_labels(model, model.transform(targets))
    return scored.select(
        "brewery_id", F.col("brewery_type").alias("original_type"), "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def brewery_type_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = models.cleaned_model(models.staging_model(raw_breweries(spark, folder)))
    accepted = accepted_values(model_tests(spark, folder))
    model, _, test = train_classifier(cleaned, accepted)
    model.write().save(new_run_path(spark, "models", "brewery_type_classifier"))
    return evaluate(model, test)


def imputation_quality(model: PipelineModel, test: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted type: held-out rows of it, rows predicted as it, rows in both, and their share."""
    scored = with_labels(model, model.transform(test)).select("brewery_type", "predicted_type")
    right = F.count_if(F.col("brewery_type") == F.col("predicted_type"))
    actual = scored.groupBy(F.col("brewery_type").alias("value")).agg(F.count(F.lit(1)).alias("actual_rows"), right.alias("correct_rows"))
    predicted = scored.groupBy(F.col("predicted_type").alias("value")).agg(F.count(F.lit(1)).alias("predicted_rows"))
    rows = accepted.select("value").distinct().join(actual, "value", "left").join(predicted, "value", "left").fillna(0)
    return rows.select(
        F.col("value").alias("predicted_type"), "actual_rows", "predicted_rows", "correct_rows",
        F.try_divide(F.col("correct_rows").cast("double"), F.col("predicted_rows").cast("double")).alias("accuracy"),
    )


def type_imputation_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the imputation model for each type it may fill in."""
    cleaned = models.cleaned_model(models.staging_model(raw_breweries(spark, folder)))
    accepted = accepted_values(model_tests(spark, folder))
    model, _, test = train_classifier(cleaned, accepted)
    return imputation_quality(model, test, accepted)


def type_imputation_job(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = models.cleaned_model(models.staging_model(raw_breweries(spark, folder)))
    accepted = accepted_values(model_tests(spark, folder))
    model, _, _ = train_classifier(cleaned, accepted)
    return impute_types(model, cleaned, accepted)
