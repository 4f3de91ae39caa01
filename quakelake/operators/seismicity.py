"""Statistics of the catalog as a whole: completeness and the frequency of magnitudes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake import domain

#: Half the step in which the catalog states magnitudes.
HALF_STEP = 0.05


def frequency_magnitude_fit(silver: DataFrame) -> DataFrame:
    """Completeness magnitude and Gutenberg-Richter a and b values per seismic region and decade.

    The completeness magnitude is the most frequent one, the greatest of several. b is the
    maximum-likelihood estimate from the events at or above it. Events are first counted per
    magnitude, of which there are few, so all that follows is small.
    """
    known = silver.where(F.col("clasificacion_magnitud") != domain.NO_MAGNITUDE_CLASS)
    counts = known.groupBy("region_sismica", "decada", "magnitud").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("region_sismica", "decada")
    counts = counts.withColumn("mc", F.max(F.struct("n", "magnitud")).over(group)["magnitud"])
    complete = F.col("magnitud") >= F.col("mc")
    fit = counts.groupBy("region_sismica", "decada", "mc").agg(
        F.sum("n").alias("eventos"),
        F.sum(F.when(complete, F.col("n"))).alias("eventos_completos"),
        F.sum(F.when(complete, F.col("n") * F.col("magnitud"))).alias("total"),
    )
    mean = F.col("total") / F.col("eventos_completos")
    fit = fit.withColumn("magnitud_media", mean).withColumn("valor_b", F.lit(math.log10(math.e)) / (F.col("magnitud_media") - (F.col("mc") - HALF_STEP)))
    return fit.select(
        "region_sismica",
        "decada",
        "eventos",
        F.col("mc").alias("magnitud_completitud"),
        "eventos_completos",
        "magnitud_media",
        "valor_b",
        (F.log10("eventos_completos") + F.col("valor_b") * F.col("mc")).alias("valor_a"),
    )
