"""Evaluation of scored rows: confusion counts, rates, AUROC and ROC curves.

Every metric takes a table of ``label`` (0.0/1.0), ``score`` (probability of label 1) and
``prediction`` (0.0/1.0), plus grouping columns ``by`` (for instance one group per run), so
it can be checked against SQL on fixed scores without a model.  TP, FP, FN and TN are
relative to the label being reported.

Counts are one grouped aggregation with partial aggregation, so a run holding most rows is
no harder than any other.  AUROC and the ROC curve need scores in order: scores are first
collapsed to one row per distinct value, then ordered with distributed running totals
(``trendforest.operators.ordering``), never by gathering a run in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendforest.operators.common import bounded_broadcast
from trendforest.operators.ordering import running_totals

LABELS = (0.0, 1.0)


def scored_holdout(holdout: DataFrame) -> DataFrame:
    """Hold-out rows with each (run_id, key_id) once and ``score = probability[1]``."""
    return holdout.dropDuplicates(["run_id", "key_id"]).select(
        "run_id",
        "cause_name",
        "key_id",
        "label",
        "prediction",
        F.element_at("probability", 2).alias("score"),
    )


def _cell(actual: float, predicted: float) -> Column:
    return F.count_if((F.col("label") == actual) & (F.col("prediction") == predicted)).cast("long")


def confusion_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n00, n01, n10, n11`` (actual, predicted) and ``rows``."""
    return df.groupBy(*by).agg(
        _cell(0.0, 0.0).alias("n00"),
        _cell(0.0, 1.0).alias("n01"),
        _cell(1.0, 0.0).alias("n10"),
        _cell(1.0, 1.0).alias("n11"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def _label_terms(label: float):
    """TP, FP, FN, TN column expressions with ``label`` taken as positive."""
    if label == 1.0:
        return F.col("n11"), F.col("n01"), F.col("n10"), F.col("n00")
    return F.col("n00"), F.col("n10"), F.col("n01"), F.col("n11")


def precision_of(label: float) -> Column:
    tp, fp, _, _ = _label_terms(label)
    return F.when(tp + fp == 0, F.lit(0.0)).otherwise(_div(tp, tp + fp))


def recall_of(label: float) -> Column:
    tp, _, fn, _ = _label_terms(label)
    return _div(tp, tp + fn)


def fpr_of(label: float) -> Column:
    _, fp, _, tn = _label_terms(label)
    return _div(fp, fp + tn)


def f1_of(label: float) -> Column:
    p, r = precision_of(label), recall_of(label)
    return F.when(r.isNull(), F.lit(None).cast("double")).when(p + r == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * p * r / (p + r)
    )


def hard_auroc_of() -> Column:
    """(1 + TPR - FPR) / 2 with label 1 positive; NULL when a label is absent."""
    return (F.lit(1.0) + recall_of(1.0) - fpr_of(1.0)) / F.lit(2.0)


def accuracy_of() -> Column:
    return _div(F.col("n00") + F.col("n11"), F.col("rows"))


def confusion_matrix(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Four rows per group, (actual, predicted) ascending, zero cells included."""
    cells = [
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"n{int(a)}{int(p)}").alias("count"))
        for a in LABELS
        for p in LABELS
    ]
    counts = confusion_counts(df, by)
    return counts.select(*by, F.explode(F.array(*cells)).alias("_c")).select(*by, "_c.*")


def _per_label(df: DataFrame, by: Sequence[str], name: str, metric) -> DataFrame:
    rows = [F.struct(F.lit(lab).alias("label"), metric(lab).alias(name)) for lab in LABELS]
    counts = confusion_counts(df, by)
    return counts.select(*by, F.explode(F.array(*rows)).alias("_m")).select(*by, "_m.*")


def precision_by_label(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """TP / (TP + FP) for each label; 0.0 when the label is never predicted."""
    return _per_label(df, by, "precision", precision_of)


def recall_by_label(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """TP / (TP + FN) for each label; NULL when no row has the label."""
    return _per_label(df, by, "recall", recall_of)


def fpr_by_label(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """FP / (FP + TN) for each label; NULL when every row has the label."""
    return _per_label(df, by, "fpr", fpr_of)


def f1_by_label(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Harmonic mean of precision and recall for each label."""
    return _per_label(df, by, "f1", f1_of)


def hard_auroc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """AUROC of the 0/1 predictions, (1 + TPR - FPR) / 2."""
    return confusion_counts(df, by).select(*by, hard_auroc_of().alias("hard_auroc"))


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return confusion_counts(df, by).select(*by, accuracy_of().alias("accuracy"))


def score_groups(df: DataFrame, by: Sequence[str] = (), score: Column | None = None) -> DataFrame:
    """One row per group and distinct score: label-1 rows ``pos`` and label-0 rows ``neg``."""
    s = score if score is not None else F.col("score")
    return df.groupBy(*by, s.alias("score")).agg(
        F.count_if(F.col("label") == 1.0).cast("long").alias("pos"),
        F.count_if(F.col("label") == 0.0).cast("long").alias("neg"),
    )


def auroc_from_groups(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUROC from per-score counts: pairs ranked right, ties counting one half."""
    cum = running_totals(groups, by, [F.col("score").asc()], ["neg"])
    below = F.col("neg_cum") - F.col("neg")
    contrib = F.col("pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("neg"))
    sums = cum.groupBy(*by).agg(
        F.sum(contrib).alias("_u"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n")
    )
    value = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
    return sums.select(*by, value.alias("auroc"))


def auroc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC of the scores; NULL when a group lacks either label."""
    return auroc_from_groups(score_groups(df, by), by)


def approx_auroc(df: DataFrame, by: Sequence[str] = (), bins: int = 400) -> DataFrame:
    """AUROC from a bounded summary, within ``1 / bins`` of the exact value.

    Scores are binned between approximate quantiles of the group, so every bin holds about
    as many rows wherever the scores crowd, and a score that is itself a quantile gets a bin
    of its own.  Rows in one bin count as ties.
    """
    if not by:
        return approx_auroc(df.withColumn("_all", F.lit(0)), ["_all"], bins).drop("_all")
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    cuts = df.groupBy(*by).agg(F.array_distinct(F.percentile_approx("score", shares, 20 * bins)).alias("_cuts"))
    rows = df.select(*by, "label", "score").join(bounded_broadcast(cuts), list(by))
    below = F.size(F.filter("_cuts", lambda c: c < F.col("score")))
    bin_ = (2 * below + F.array_contains("_cuts", F.col("score")).cast("int")).cast("long")
    return auroc_from_groups(score_groups(rows, by, bin_), by)


def _group_totals(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    return groups.groupBy(*by).agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"), F.count(F.lit(1)).alias("_k")
    )


def roc_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC points per group: (0,0), one point per distinct score descending, then (1,1).

    ``tpr`` and ``fpr`` at threshold s count rows with score >= s.  Groups lacking either
    label give no points.
    """
    if not by:
        return roc_curve(df.withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    groups = score_groups(df, by).withColumn("_one", F.lit(1).cast("long"))
    cum = running_totals(groups, by, [F.col("score").desc()], ["pos", "neg", "_one"])
    totals = bounded_broadcast(_group_totals(groups, by).where((F.col("_P") > 0) & (F.col("_N") > 0)))
    inner = cum.join(totals, list(by))
    points = inner.select(
        *by,
        F.col("_one_cum").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("neg_cum") / F.col("_N")).alias("fpr"),
        (F.col("pos_cum") / F.col("_P")).alias("tpr"),
    )
    null = F.lit(None).cast("double")
    start = totals.select(*by, F.lit(0).alias("point"), null.alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = totals.select(
        *by, (F.col("_k") + 1).cast("int").alias("point"), null.alias("threshold"),
        F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"),
    )
    return start.unionByName(points).unionByName(end)


def binned_roc_curve(df: DataFrame, by: Sequence[str] = (), max_points: int = 1000) -> DataFrame:
    """At most ``max_points + 2`` points of the exact curve per group.

    Interior points are binned by ``fpr + tpr`` (which only grows along the curve) into
    ``max_points`` bins, and the last point of each bin is kept; between kept points the
    curve moves by at most 2 / max_points, which bounds the area error by about that much.
    Groups with at most ``max_points`` distinct scores keep every point.
    """
    from pyspark.sql import Window

    if not by:
        return binned_roc_curve(df.withColumn("_all", F.lit(0)), ["_all"], max_points).drop("_all")
    curve = roc_curve(df, by)
    interior = curve.where(F.col("threshold").isNotNull())
    frames = curve.where(F.col("threshold").isNull())
    n_points = interior.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    keyed = interior.join(bounded_broadcast(n_points), list(by))
    b = F.greatest(F.ceil((F.col("fpr") + F.col("tpr")) * (max_points / 2.0)), F.lit(1))
    bin_id = F.when(F.col("_n") <= max_points, F.col("point").cast("long")).otherwise(b.cast("long"))
    kept = (
        keyed.groupBy(*by, bin_id.alias("_bin"))
        .agg(F.max_by(F.struct("point", "threshold", "fpr", "tpr"), F.col("point")).alias("_p"))
        .select(*by, "_p.*")
    )
    both = frames.unionByName(kept)
    order = Window.partitionBy(*by).orderBy("point")
    return both.select(
        *by,
        (F.row_number().over(order) - 1).cast("int").alias("point"),
        "threshold",
        "fpr",
        "tpr",
    )


def run_summary(df: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group: confusion counts joined with the exact AUROC."""
    counts = confusion_counts(df, by)
    return counts.join(auroc(df, by), list(by), "left")


def evaluation_report(df: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """The study's report per group, in its order, as (position, metric, label, predicted, value)."""
    null = F.lit(None).cast("double")

    def row(position, metric, label, predicted, value):
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(metric).alias("metric"),
            (F.lit(label).cast("double") if label is not None else null).alias("label"),
            (F.lit(predicted).cast("double") if predicted is not None else null).alias("predicted"),
            value.cast("double").alias("value"),
        )

    rows = [row(1, "auroc", None, None, F.col("auroc"))]
    position = 2
    for metric, fn in (("precision", precision_of), ("recall", recall_of), ("fpr", fpr_of), ("f1", f1_of)):
        for lab in LABELS:
            rows.append(row(position, metric, lab, None, fn(lab)))
            position += 1
    rows.append(row(position, "hard_auroc", None, None, hard_auroc_of()))
    position += 1
    for a in LABELS:
        for p in LABELS:
            rows.append(row(position, "confusion", a, p, F.col(f"n{int(a)}{int(p)}")))
            position += 1
    summary = run_summary(df, by)
    return summary.select(*by, F.explode(F.array(*rows)).alias("_r")).select(*by, "_r.*")


def metrics_by_run(df: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """One summary row per run: cause, size, positives and the main metrics."""
    counts = df.groupBy(*by).agg(
        F.min("cause_name").alias("cause_name"),
        _cell(0.0, 0.0).alias("n00"),
        _cell(0.0, 1.0).alias("n01"),
        _cell(1.0, 0.0).alias("n10"),
        _cell(1.0, 1.0).alias("n11"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("label") == 1.0).cast("long").alias("positives"),
    )
    summary = counts.join(auroc(df, by), list(by), "left")
    return summary.select(
        *by,
        "cause_name",
        "rows",
        "positives",
        "auroc",
        hard_auroc_of().alias("hard_auroc"),
        accuracy_of().alias("accuracy"),
        precision_of(1.0).alias("precision_1"),
        recall_of(1.0).alias("recall_1"),
        f1_of(1.0).alias("f1_1"),
    )
