"""Learned helpers trained with Spark ML on features Spark computes from the sales.

* ``ticket_label_classifier`` suggests an admission class for any raw ticket
  label, including labels no rule maps, from the label text alone.
* ``repeat_buyer_propensity`` scores how likely a buyer is to attend again,
  from their attendance history before a cutoff date.

Features are built with DataFrame aggregations and Spark ML transformers;
training and scoring run on executors, never on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.recode import classes_of, recode_cascade
from marquee.sources.staging import new_work_dir, stage_table


def label_training_set(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct raw labels with line counts and their rule class (NULL when not a class)."""
    labels = (
        sales.filter(F.col("ticket_type").isNotNull())
        .groupBy(F.col("ticket_type").alias("raw_label"))
        .agg(F.count(F.lit(1)).cast("double").alias("lines"))
        .withColumn("recoded", F.col("raw_label"))
    )
    recoded = recode_cascade(labels, "recoded", rules, passes=(1, 2))
    classes = classes_of(rules)
    return recoded.join(classes, F.col("recoded") == F.col("class"), "left").select(
        "raw_label", "lines", F.col("class").alias("rule_class")
    )


def _label_features() -> Pipeline:
    """Word tokens and character trigrams of the label text, hashed into one vector."""
    text = RegexTokenizer(inputCol="_text", outputCol="_chars", pattern="", gaps=True, toLowercase=True)
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^a-z0-9]+", toLowercase=True)
    grams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    return Pipeline(stages=[
        text, words, grams,
        HashingTF(inputCol="_words", outputCol="_wv", numFeatures=1 << 12),
        HashingTF(inputCol="_trigrams", outputCol="_tv", numFeatures=1 << 14),
        VectorAssembler(inputCols=["_wv", "_tv"], outputCol="_x"),
    ])


def ticket_label_classifier(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw label with a suggested class and the model's confidence."""
    labels = label_training_set(sales, rules).withColumn(
        "_text", F.concat(F.lit(" "), F.rtrim("raw_label"), F.lit(" "))
    )
    featured = _label_features().fit(labels).transform(labels)
    train = featured.filter(F.col("rule_class").isNotNull())
    indexer = StringIndexer(inputCol="rule_class", outputCol="_y").fit(train)
    model = LogisticRegression(
        featuresCol="_x", labelCol="_y", weightCol="lines", maxIter=15, regParam=1e-4, family="multinomial"
    ).fit(indexer.transform(train))
    to_class = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=indexer.labels)
    return to_class.transform(model.transform(featured)).select(
        "raw_label",
        "predicted_class",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def buyer_features(facts: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per buyer email: label and history features from lines dated before ``cutoff``."""
    c = F.lit(cutoff)
    keyed = facts.filter(F.col("email_key").isNotNull() & F.col("attend_date").isNotNull())
    before = F.col("attend_date") < c
    return (
        keyed.groupBy(F.col("email_key").alias("email"))
        .agg(
            F.count(F.when(before, 1)).alias("lines"),
            F.count_distinct(F.when(before, F.struct("event_key", "date_key"))).alias("shows"),
            F.count_distinct(F.when(before, F.year("attend_date"))).alias("years"),
            F.count_distinct(F.when(before, F.col("event_key"))).alias("titles"),
            F.datediff(c, F.max(F.when(before, F.col("attend_date")))).alias("days_since_last"),
            F.datediff(c, F.min(F.when(before, F.col("attend_date")))).alias("days_since_first"),
            F.count(F.when(before & (F.col("attend_date") >= F.add_months(c, -12)), 1)).alias("recent_lines"),
            F.coalesce(F.sum(F.when(before, F.col("amount"))), F.lit(0)).cast("double").alias("spent"),
            F.max((F.col("attend_date") >= c).cast("int")).cast("double").alias("label"),
        )
        .filter(F.col("lines") > 0)
    )


def _signed_log(c: F.Column) -> F.Column:
    """sign(x) * log(1 + |x|): keeps refunds' negative totals defined; NULL becomes 0."""
    x = F.coalesce(c.cast("double"), F.lit(0.0))
    return F.signum(x) * F.log1p(F.abs(x))


FEATURES = ["lines", "shows", "years", "titles", "days_since_last", "days_since_first", "recent_lines", "spent"]


def repeat_buyer_propensity(facts: DataFrame, cutoff: dt.date = dt.date(2018, 1, 1)) -> DataFrame:
    """Each buyer with a line before ``cutoff``, scored by the chance of a line on or after it."""
    feats = buyer_features(facts, cutoff).select(
        "email", "label", *[_signed_log(F.col(f)).alias(f) for f in FEATURES]
    )
    # Scaling, training and scoring each read the features.
    feats = stage_table(feats, f"{new_work_dir(facts.sparkSession, 'propensity')}/features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=15, regParam=1e-3),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("email", vector_to_array("probability")[1].alias("score"))
