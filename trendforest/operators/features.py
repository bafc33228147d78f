"""Feature vectors, label indexing and feature summaries for the forest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendforest.operators.common import bounded_broadcast
from trendforest.sources.schemas import CLASS_COLUMN, TRAINING_FEATURES


def assemble_features(df: DataFrame, columns: Sequence[str] = tuple(TRAINING_FEATURES), output: str = "features") -> DataFrame:
    """Pack the feature columns into one vector, in the given order."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)


def features_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column by an array of doubles."""
    return df.withColumn(column, vector_to_array(F.col(column)))


def label_mapping(
    training: DataFrame, column: str = CLASS_COLUMN, order: str = "frequencyDesc", by: Sequence[str] = ()
) -> DataFrame:
    """One row per class: its row count and its indexed ``label``.

    ``frequencyDesc`` gives 0.0 to the most frequent class (ties: the class whose text form
    sorts first), so label 1 is the rarer class; ``alphabetAsc`` orders by text form only.
    The table has one row per class, and the numbering window runs over it alone.
    """
    counts = training.groupBy(*by, column).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    text = F.col(column).cast("string")
    if order == "frequencyDesc":
        w = Window.partitionBy(*by).orderBy(F.col("rows").desc(), text.asc())
    elif order == "alphabetAsc":
        w = Window.partitionBy(*by).orderBy(text.asc())
    else:
        raise ValueError(f"unknown order {order!r}")
    return counts.select(*by, column, (F.row_number().over(w) - 1).cast("double").alias("label"), "rows")


def index_label(df: DataFrame, mapping: DataFrame, column: str = CLASS_COLUMN, by: Sequence[str] = ()) -> DataFrame:
    """Attach the indexed ``label`` of each row's class (the mapping is one row per class)."""
    return df.join(bounded_broadcast(mapping.select(*by, column, "label")), [*by, column])


def categorical_features(
    assembled: DataFrame, max_categories: int = 2, columns: Sequence[str] = tuple(TRAINING_FEATURES)
) -> DataFrame:
    """Which features have at most ``max_categories`` distinct values, and their codes.

    Fitted with MLlib's VectorIndexer (a distributed distinct-value count per feature);
    a value's category code is its index in ascending order.
    """
    model = VectorIndexer(inputCol="features", outputCol="_indexed", maxCategories=max_categories).fit(assembled)
    maps = model.categoryMaps
    rows = []
    for position, name in enumerate(columns):
        codes = maps.get(position)
        values = sorted(float(v) for v in codes) if codes else []
        rows.append((position, name, codes is not None, values))
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("categorical", T.BooleanType()),
            T.StructField("categories", T.ArrayType(T.DoubleType())),
        ]
    )
    return assembled.sparkSession.createDataFrame(rows, schema)


def feature_quantiles(
    training: DataFrame,
    by: str = CLASS_COLUMN,
    columns: Sequence[str] = tuple(TRAINING_FEATURES),
    probabilities: Sequence[float] = tuple(round(0.1 * i, 1) for i in range(1, 10)),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of each feature per class, from mergeable sketches.

    Features are unpivoted to (class, feature, value) and summarised with
    ``percentile_approx`` per group; the rank error is at most 1/``accuracy`` of the group.
    """
    long = training.unpivot([by], list(columns), "feature", "value")
    qs = F.array(*[F.lit(float(p)) for p in probabilities])
    summary = long.where(F.col("value").isNotNull()).groupBy(by, "feature").agg(
        F.percentile_approx("value", qs, accuracy).alias("_v")
    )
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))
    return summary.select(by, "feature", F.explode(pairs).alias("_q")).select(
        by, "feature", F.col("_q.q").alias("q"), F.col("_q.value").cast("double").alias("value")
    )
