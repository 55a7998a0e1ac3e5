"""Held-out metrics as DataFrame aggregations.

Each metric reduces the scored rows to a few counts with one aggregation (map
side partial counts), so evaluation cost grows with the held-out set only
through a scan. Inputs carry ``label`` (class index, null for a label the model
never saw) and ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame) -> DataFrame:
    """``test_rows, correct, accuracy``; a row with an unseen label is never correct."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.coalesce(F.col("label") == F.col("prediction"), F.lit(False))).alias("correct"),
    )
    return agg.select(
        F.col("test_rows").cast("bigint"),
        F.col("correct").cast("bigint"),
        F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")).alias("accuracy"),
    )


def confusion_counts(scored: DataFrame, labels: Sequence[str], label_text_col: str = "Sentiment") -> DataFrame:
    """Rows per (true label, predicted class), with the predicted class's label text."""
    names = F.array(*[F.lit(x) for x in labels])
    counts = scored.groupBy(label_text_col, "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.col(label_text_col).alias("label"),
        F.col("label").alias("label_index"),
        "prediction",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_label"),
        "rows",
    )


def weighted_f1(scored: DataFrame) -> DataFrame:
    """``test_rows, weighted_f1`` over rows whose label the model knows.

    The per-class precision/recall come from the (label, prediction) count
    table, which has at most classes x classes rows.
    """
    known = scored.where(F.col("label").isNotNull())
    pairs = known.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    per_class_true = pairs.groupBy(F.col("label").alias("c")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("tp")
    )
    per_class_pred = pairs.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    per_class = per_class_true.join(per_class_pred, "c", "left").fillna(0, ["tp", "predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.col("tp") / F.col("support")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    summed = per_class.agg(F.sum("support").alias("test_rows"), F.sum(F.col("support") * f1).alias("s"))
    return summed.select(
        F.coalesce(F.col("test_rows").cast("bigint"), F.lit(0).cast("bigint")).alias("test_rows"),
        F.when(F.col("test_rows") > 0, F.col("s") / F.col("test_rows")).alias("weighted_f1"),
    )


def one_vs_rest_auc(scored: DataFrame, positive_index: int | None, label_text_col: str = "Sentiment", positive_label: str = "negative") -> DataFrame:
    """``positives, negatives, auc`` of a hard one-versus-rest prediction.

    With a 0/1 score the ROC curve has one inner point, so the area is
    ``(true positive rate + true negative rate) / 2``. ``positive_index`` is the
    class index of ``positive_label``; when the model has no such class every
    score is 0.
    """
    y = F.col(label_text_col) == F.lit(positive_label)
    hit = (F.col("prediction") == F.lit(float(positive_index))) if positive_index is not None else F.lit(False)
    labelled = scored.where(F.col(label_text_col).isNotNull())
    agg = labelled.agg(
        F.count_if(y).alias("positives"),
        F.count_if(~y).alias("negatives"),
        F.count_if(y & hit).alias("tp"),
        F.count_if(~y & ~hit).alias("tn"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        (F.col("tp") / F.col("positives") + F.col("tn") / F.col("negatives")) / 2,
    )
    return agg.select(F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))
