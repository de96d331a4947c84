"""Models over gas prices: a daily-median forecast and a per-transaction anomaly score."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlens.operators.activity import daily_median_gas, with_block_day

HOLDOUT_DAYS = 7


def _features(series: DataFrame, origin) -> DataFrame:
    return series.select(
        "*",
        (F.datediff("day", F.lit(origin)).cast("double")).alias("t"),
        (F.dayofweek("day") - 1).cast("double").alias("dow"),
    )


def fit_median_forecast(train: DataFrame) -> PipelineModel:
    """Linear model of log median on a day index and the day of the week."""
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
            VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0),
        ]
    )
    return pipeline.fit(train)


def gas_price_forecast(txns: DataFrame, blocks: DataFrame, model_path: str | None = None, holdout: int = HOLDOUT_DAYS) -> DataFrame:
    """Forecast the median gas price of the series' last `holdout` days from the earlier ones only.

    The series is the exact daily median, one row per day that has prices; others are no days of it. Training uses days before
    the holdout; the naive forecast repeats the last training day's median.
    """
    # One row per day: small enough to keep in memory across the fit and the forecast.
    series = daily_median_gas(txns, blocks).select("day", "median_gas").cache()
    first_day = series.agg(F.min("day")).first()[0]
    cutoff = F.lit(series.orderBy(F.desc("day")).limit(holdout).agg(F.min("day")).first()[0])
    data = _features(series, first_day).withColumn("label", F.log(F.col("median_gas").cast("double") + 1.0))
    train = data.where(F.col("day") < cutoff)
    test = data.where(F.col("day") >= cutoff)
    model = fit_median_forecast(train)
    if model_path:
        model.write().overwrite().save(model_path)
    naive = train.orderBy(F.col("day").desc()).select(F.col("median_gas").alias("naive")).limit(1)
    predicted = model.transform(test).select("day", "median_gas", (F.exp("prediction") - 1.0).alias("forecast"))
    return predicted.crossJoin(naive).select(
        "day", F.col("median_gas").alias("actual"), "forecast", F.col("naive").cast("decimal(38,1)")
    )


def gas_price_anomaly(txns: DataFrame, blocks: DataFrame, threshold: float = 4.0, accuracy: int = 10000) -> DataFrame:
    """Score each priced transaction against its UTC day's robust spread of log gas price.

    The model per day is the approximate quartiles of ln(1 + gas_price); the score is the
    distance from the median in units of IQR / 1.349 (a normal standard deviation).
    Transactions with |score| above `threshold` are flagged.
    """
    priced = with_block_day(txns.where(F.col("gas_price").isNotNull()), blocks).withColumn(
        "_lg", F.log(F.col("gas_price").cast("double") + 1.0)
    )
    model = priced.groupBy("day").agg(F.percentile_approx("_lg", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    model = model.select(
        "day",
        F.col("_q")[1].alias("_med"),
        F.greatest((F.col("_q")[2] - F.col("_q")[0]) / 1.349, F.lit(1e-9)).alias("_scale"),
    )
    scored = priced.join(F.broadcast(model), "day").withColumn("score", (F.col("_lg") - F.col("_med")) / F.col("_scale"))
    return scored.select(
        "tx_hash",
        "day",
        "gas_price",
        (F.exp("_med") - 1.0).alias("expected_gas"),
        "score",
        (F.abs("score") > threshold).alias("is_anomaly"),
    )
