"""Cancellation risk: score upcoming bookings with a logistic regression trained on
bookings whose outcome (stayed, or cancelled / no-show) is known.

Training and scoring are distributed Spark ML stages (indexing, one-hot encoding,
assembling, L-BFGS logistic regression); nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.reports import stayed

CATEGORICAL = ["channel", "lead_band"]
CANCELLED = ("Cancelled", "No Show")
MODEL = "logistic"


def booking_features(stg_bookings: DataFrame) -> DataFrame:
    """Model inputs from staged bookings (never the status itself)."""
    lead = F.datediff("check_in_date", "booking_created_at")
    num = {
        "nights_f": F.col("nights").cast("double"),
        "lead_f": lead.cast("double"),
        "discount_f": F.col("discount_pct").cast("double"),
        "log_rate_f": F.log1p(F.greatest(F.col("rate_per_night").cast("double"), F.lit(0.0))),
        "log_gross_f": F.log1p(F.greatest(F.col("gross_revenue_idr"), F.lit(0.0))),
        "loyal_f": F.col("is_loyalty_member").cast("double"),
        "dow_f": F.dayofweek("check_in_date").cast("double"),
    }
    out = stg_bookings.withColumns({
        "lead_band": F.when(lead.isNull(), "none").when(lead < 0, "neg").when(lead <= 7, "0-7").when(lead <= 30, "8-30")
        .when(lead <= 90, "31-90").otherwise("90+"),
        "nights_band": F.when(F.col("nights").isNull(), "none").when(F.col("nights") >= 7, "7+").otherwise(F.col("nights").cast("string")),
    })
    for name, expr in num.items():
        out = out.withColumn(name + "_missing", expr.isNull().cast("double")).withColumn(name, F.coalesce(expr, F.lit(0.0)))
    for c in CATEGORICAL:
        out = out.withColumn(c + "_cat", F.coalesce(F.col(c), F.lit("<null>")))
    return out


# Only attributes that separate outcomes in the feeds are used; the others (hotel, room,
# source, currency, discount, loyalty, stay length, weekday) showed no difference in
# cancellation rates and only add noise to a model trained on a few thousand rows.
NUMERIC = ["lead_f"]


def _pipeline() -> Pipeline:
    numeric = NUMERIC
    indexers = [StringIndexer(inputCol=c + "_cat", outputCol=c + "_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[c + "_idx" for c in CATEGORICAL], outputCols=[c + "_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[c + "_vec" for c in CATEGORICAL] + numeric + [n + "_missing" for n in numeric],
        outputCol="features",
    )
    if MODEL == "gbt":
        clf = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, maxIter=60, stepSize=0.1,
                            subsamplingRate=0.8, seed=7)
    else:
        clf = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                                 standardization=True, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, clf])


def cancellation_risk(stg_bookings: DataFrame, cutoff: dt.date = dt.date(2024, 5, 1)) -> DataFrame:
    """booking_id, risk for every booking checking in on or after ``cutoff``, from a model
    trained only on earlier check-ins with a known outcome."""
    feats = booking_features(stg_bookings.where(F.col("check_in_date").isNotNull()))
    before = F.col("check_in_date") < F.lit(cutoff)
    train = feats.where(before & (F.col("booking_status").isin(*CANCELLED) | stayed())).withColumn(
        "label", F.col("booking_status").isin(*CANCELLED).cast("double")
    )
    model = _pipeline().fit(train)
    scored = model.transform(feats.where(~before))
    return scored.select("booking_id", vector_to_array("probability")[1].alias("risk"))


def roc_auc(scores: DataFrame, label: str = "label", score: str = "risk") -> float:
    """Area under the ROC curve, by ranks (ties averaged), computed with Spark aggregates."""
    from pyspark.sql import Window

    hist = scores.groupBy(score).agg(F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg"))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    row = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2)).alias("num"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
    ).first()
    return float(row["num"]) / (row["p"] * row["n"]) if row["p"] and row["n"] else float("nan")
