"""A model of inactivity: predict whether a silver user is inactive.

Features are age, e-mail domain and sign-up month (missing allowed). Age is bucketed by decade so the model
can learn a non-linear age effect, and a logistic regression is fitted with Spark
ML on the training rows. Rows whose row_id is a multiple of five are held out.

Features are hashed, so every domain counts and no list of values is made. The feature
rows are materialised once and all passes of the training read them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions import text
from layercake.plans.layers import silver_table
from layercake.sources.storage import checkpoint

FEATURES = ("age_bucket", "domain", "signup_month")
HASHED_FEATURES = 1 << 16


def model_frame(silver: DataFrame) -> DataFrame:
    """Labelled rows (active or inactive only) with the three raw features and the split."""
    s = silver.where(F.col("subscription_status").isin("active", "inactive"))
    return s.select(
        (F.col("subscription_status") == F.lit("inactive")).cast("double").alias("label"),
        F.coalesce(F.floor(F.col("age") / 10).cast("string"), F.lit("none")).alias("age_bucket"),
        F.coalesce(text.email_domain(F.col("email")), F.lit("none")).alias("domain"),
        F.coalesce(F.month("signup_date").cast("string"), F.lit("none")).alias("signup_month"),
        (F.pmod(F.col("row_id"), F.lit(5)) == 0).alias("held_out"),
    )


def inactive_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 4/5 of silver, report held-out accuracy against the majority baseline."""
    frame = checkpoint(model_frame(silver_table(spark, data_dir)))
    train = frame.where(~F.col("held_out"))
    test = frame.where(F.col("held_out"))
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES)
    fitted = Pipeline(stages=[hasher, LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)
    majority = train.agg(F.avg("label").alias("p")).select((F.col("p") >= 0.5).cast("double").alias("majority"))
    scored = fitted.transform(test)
    train_rows = train.count()
    major = majority.first()["majority"]  # one row: the majority label of the training rows
    return scored.agg(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("label") == F.lit(major)).cast("double")).alias("baseline"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
