"""Forecasts of traded volume, one trading day ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.analytics import series

# Volumes swing between days and drift over weeks: means over so many earlier rows.
_SPANS = (1, 5, 20)


def forecast_volume(stock: DataFrame, cutoff: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """A forecast of each stock's volume on every row from ``cutoff`` on, from its earlier rows.

    One linear model for all stocks weighs the mean logarithms of the last 1, 5
    and 20 volumes.  It learns from rows before ``cutoff`` only; without any, the
    mean of the last 20 is the forecast.  Rows without a volume above 0 don't
    count, repeated rows count once, and a symbol's first 20 rows get no forecast.
    """
    rows = stock.where("volume > 0").select("symbol", "transaction_date", "volume").distinct()
    logs = rows.withColumn("log_volume", F.ln("volume"))
    means = {f"mean_{n}": F.avg("log_volume").over(series().rowsBetween(-n, -1)) for n in _SPANS}
    longest = max(_SPANS)
    earlier = F.count("log_volume").over(series().rowsBetween(-longest, -1))
    known = logs.withColumns({**means, "earlier": earlier}).where(F.col("earlier") == longest)
    past, wanted = known.where(F.col("transaction_date") < F.lit(cutoff)), known.where(F.col("transaction_date") >= F.lit(cutoff))
    if past.isEmpty():
        forecast = wanted.withColumn("prediction", F.col(f"mean_{longest}"))
    else:
        vectors = VectorAssembler(inputCols=list(means), outputCol="features")
        model = LinearRegression(labelCol="log_volume", solver="normal").fit(vectors.transform(past))
        forecast = model.transform(vectors.transform(wanted))
    return forecast.select("symbol", "transaction_date", "volume", F.exp("prediction").alias("forecast"))
