"""What shifts a rating: the effect of each factor with the others held equal.

Ratings are explained by a constant and one effect per factor level. Rows are first counted per
combination of levels and rating, so the fit reads as many rows as there are combinations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTS_SCHEMA = "factor string, level string, n_ratings bigint, effect double"


def factor_effects(rows: DataFrame, factors: list[str], target: str) -> DataFrame:
    """``factor``, ``level``, ``n_ratings`` and ``effect`` of each level of the ``factors``, and one row ``constant``.

    Constant and effects minimise the squared errors of ``target`` plus the squared effects. Rows without a
    ``target`` are left out; NULL is a level of its own. The levels, not the rows, are held by the driver.
    """
    spark = rows.sparkSession
    # A mark before each text tells NULL from an empty text.
    levels = [F.coalesce(F.concat(F.lit("="), F.col(f).cast("string")), F.lit("null")).alias(f) for f in factors]
    cells = rows.where(F.col(target).isNotNull()).select(*levels, F.col(target).cast("double").alias("label")) \
        .groupBy(*factors, "label").agg(F.count(F.lit(1)).cast("double").alias("weight")).persist()
    total, spread = cells.agg(F.sum("weight"), F.sqrt(
        F.sum(F.col("weight") * F.col("label") ** 2) / F.sum("weight") - (F.sum(F.col("weight") * F.col("label")) / F.sum("weight")) ** 2)).first()
    if total is None:
        return spark.createDataFrame([], EFFECTS_SCHEMA)
    indexer = StringIndexer(inputCols=factors, outputCols=[f + "_index" for f in factors]).fit(cells)
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f + "_level" for f in factors], dropLast=False)
    indexed = indexer.transform(cells)
    featured = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features").transform(encoder.fit(indexed).transform(indexed))
    # Spark averages the squared errors and divides the penalty by the target's deviation.
    model = LinearRegression(weightCol="weight", regParam=spread / total, elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=1000).fit(featured)
    names = [(f, label) for f, labels in zip(factors, indexer.labelsArray) for label in labels]
    effects = spark.createDataFrame([(f, label, float(e)) for (f, label), e in zip(names, model.coefficients.toArray())],
                                    "factor string, marked string, effect double")
    counts = reduce(DataFrame.union, [cells.groupBy(F.lit(f).alias("factor"), F.col(f).alias("marked")).agg(F.sum("weight").cast("bigint").alias("n_ratings"))
                                      for f in factors])
    level = F.when(F.col("marked") != "null", F.substr("marked", F.lit(2)))
    constant = spark.createDataFrame([("constant", None, int(total), float(model.intercept))], EFFECTS_SCHEMA)
    return counts.join(effects, ["factor", "marked"]).select("factor", level.alias("level"), "n_ratings", "effect").union(constant)
