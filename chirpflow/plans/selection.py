"""Choosing a classifier: its smoothing by cross-validation, and its kind on the held-out part."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes, OneVsRest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions.split import split_fold
from chirpflow.operators.windows import BROADCAST_MAX_ROWS
from chirpflow.plans import classifier as clf
from chirpflow.plans import evaluation
from chirpflow.plans.training import HeldOut

SMOOTHINGS = (0.1, 0.5, 1.0, 2.0, 5.0)
FOLDS = 5
# Stands for the class prior among a row's tokens, which are never empty.
_PRIOR = ""


def _without_each_fold(counts: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``values`` summed over all folds but one, for each ``fold`` left out: the total minus the fold's part."""
    parts = [F.sum(F.when(F.col("fold") == k, F.col(v)).otherwise(0)).alias(f"{v}_{k}") for v in values for k in range(FOLDS)]
    totals = counts.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values], *parts)
    rest = [F.struct(F.lit(k).alias("fold"), *[(F.col(v) - F.col(f"{v}_{k}")).alias(v) for v in values]) for k in range(FOLDS)]
    return totals.select(*keys, F.explode(F.array(*rest)).alias("rest")).select(*keys, "rest.*")


def _fold_weights(tokens: DataFrame, smoothings: Sequence[float], settings: clf.ClassifierSettings) -> DataFrame:
    """``fold, term, label, label_index, weights``: the models learned without each fold, one weight for each smoothing.

    ``weights`` of the empty term are the class priors.
    """
    seen = F.concat(F.transform("filtered", lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
                    F.transform(F.array_distinct("filtered"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    counted = tokens.select("fold", "label", F.explode(seen).alias("t")).groupBy("fold", "label", "t.term").agg(F.sum("t.occ").alias("occ"), F.sum("t.doc").alias("doc"))
    by_class = _without_each_fold(counted, ["term", "label"], ["occ", "doc"])

    terms = by_class.groupBy("fold", "term").agg(F.sum("occ").alias("total"), F.sum("doc").alias("rows")).where(F.col("rows") >= settings.min_df)
    place = F.row_number().over(Window.partitionBy("fold").orderBy(F.desc("total"), "term"))
    terms = terms.withColumn("place", place).where(F.col("place") <= settings.vocab_size).select("fold", "term")

    classes = _without_each_fold(tokens.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("rows")), ["label"], ["rows"]).where("rows > 0")
    of_fold = Window.partitionBy("fold")
    classes = classes.select(
        "fold", "label", "rows", (F.row_number().over(of_fold.orderBy(F.desc("rows"), "label")) - 1).alias("label_index"),
        F.sum("rows").over(of_fold).alias("n"), F.count(F.lit(1)).over(of_fold).alias("k"),
    )
    grid = terms.join(F.broadcast(classes.select("fold", "label", "label_index")), "fold").join(by_class.select("fold", "term", "label", "occ"), ["fold", "term", "label"], "left").fillna(0, ["occ"])
    sizes = grid.groupBy("fold", "label").agg(F.sum("occ").alias("s"), F.count(F.lit(1)).alias("v"))
    of_terms = grid.join(F.broadcast(sizes), ["fold", "label"])

    def weights(count: str, total: str, kinds: str) -> F.Column:
        return F.array(*[F.log((F.col(count) + a) / (F.col(total) + a * F.col(kinds))) for a in smoothings]).alias("weights")

    columns = ["fold", "label", "label_index"]
    return classes.select(*columns, F.lit(_PRIOR).alias("term"), weights("rows", "n", "k")).unionByName(of_terms.select(*columns, "term", weights("occ", "s", "v")))


def cross_validate(train: DataFrame, smoothings: Sequence[float] = SMOOTHINGS, settings: clf.ClassifierSettings = clf.ClassifierSettings(), id_col: str = "ItemID") -> DataFrame:
    """``smoothing, rows, correct, accuracy, chosen`` over labelled training rows.

    The rows are dealt into five folds by id. Each fold is predicted by the models
    learned from the other four; their counts are the totals minus the fold's own,
    so the corpus is counted once for all of them. ``chosen`` marks the most
    accurate smoothing, the smaller one of equals.
    """
    labelled = train.where(F.col(settings.label_col).isNotNull())
    tokens = clf.tokenize(labelled, settings).select(split_fold(id_col, FOLDS).alias("fold"), F.col(settings.label_col).alias("label"), clf.FILTERED_COL)
    weights = _fold_weights(tokens, smoothings, settings).withColumnsRenamed({"label": "class"})
    if settings.vocab_size * FOLDS <= BROADCAST_MAX_ROWS:
        weights = F.broadcast(weights)
    numbered = tokens.withColumn("row", F.monotonically_increasing_id())
    terms = numbered.select("row", "fold", "label", F.explode(F.array_append(clf.FILTERED_COL, F.lit(_PRIOR))).alias("term"))
    places = range(len(smoothings))
    scores = terms.join(weights, ["fold", "term"]).groupBy("row", "label", "class", "label_index").agg(*[F.sum(F.col("weights")[k]).alias(f"s{k}") for k in places])
    best = [F.max(F.struct(F.col(f"s{k}"), -F.col("label_index"), F.col("class").alias("predicted")))["predicted"].alias(f"p{k}") for k in places]
    predicted = scores.groupBy("row", "label").agg(*best)
    counts = predicted.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f"p{k}") == F.col("label")).alias(f"c{k}") for k in places])
    each = F.explode(F.array(*[F.struct(F.lit(float(a)).alias("smoothing"), F.col(f"c{k}").alias("correct")) for k, a in enumerate(smoothings)])).alias("each")
    found = counts.select("rows", each).select("each.smoothing", "rows", "each.correct")
    found = found.withColumn("accuracy", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")))
    # A handful of rows, one for each smoothing.
    first = F.row_number().over(Window.orderBy(F.desc("correct"), "smoothing"))
    return found.withColumn("chosen", first == 1)


def compare(held: HeldOut, settings: clf.ClassifierSettings = clf.ClassifierSettings()) -> tuple[DataFrame, PipelineModel]:
    """The held-out quality of three kinds of classifier, and the most accurate one.

    Returns ``classifier, test_rows, correct, accuracy, weighted_f1, chosen``. All
    three learn from the same features, which are computed once.
    """
    spark = held.train.sparkSession
    featurizer = PipelineModel(stages=held.model.stages[:-1])
    labels = len(clf.model_labels(held.model))

    def features(rows: DataFrame) -> DataFrame:
        text = F.coalesce(F.col(settings.text_col), F.lit(""))
        # A computed label drops the index's metadata, which counts unknown labels as one more class.
        return featurizer.transform(rows.withColumn(settings.text_col, text)).select(clf.FEATURES_COL, (F.col(clf.INDEX_COL) + F.lit(0.0)).alias(clf.INDEX_COL)).persist()

    train, test = features(held.train), features(held.test)
    columns = {"featuresCol": clf.FEATURES_COL, "labelCol": clf.INDEX_COL}
    kinds = {
        "naive_bayes": NaiveBayes(smoothing=settings.smoothing, modelType="multinomial", **columns),
        "logistic_regression": LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.0, **columns),
        "linear_svm": OneVsRest(classifier=LinearSVC(maxIter=10, regParam=0.1), parallelism=max(labels, 1), **columns),
    }
    rows, best = [], None
    for name, estimator in kinds.items():
        fitted = estimator.fit(train)
        scored = fitted.transform(test).withColumn(clf.INDEX_COL, F.when(F.col(clf.INDEX_COL) < labels, F.col(clf.INDEX_COL)))
        total = evaluation.accuracy(scored).first()
        rows.append([name, total["test_rows"], total["correct"], total["accuracy"], evaluation.weighted_f1(scored).first()["weighted_f1"]])
        if best is None or total["correct"] > best[0]:
            best = total["correct"], name, fitted
    train.unpersist()
    test.unpersist()
    schema = "classifier string, test_rows bigint, correct bigint, accuracy double, weighted_f1 double, chosen boolean"
    return spark.createDataFrame([(*r, r[0] == best[1]) for r in rows], schema), PipelineModel(stages=[*featurizer.stages, best[2]])
