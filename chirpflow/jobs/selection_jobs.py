"""Jobs that choose a classifier before it goes live: its smoothing, its kind, and a refit on all labels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.jobs.corpus_jobs import prepared_corpus
from chirpflow.jobs.model_jobs import CLASSIFIER_CTES, held_out, saved_model, scored_texts_sql
from chirpflow.plans import classifier as clf
from chirpflow.plans import selection
from chirpflow.plans.training import labelled_parts
from chirpflow.session import work_folder
from chirpflow.sources.tables import FEED_LINES, read_table


def choose_smoothing(corpus: DataFrame, model_path: str, settings: clf.ClassifierSettings = clf.ClassifierSettings()) -> DataFrame:
    """Cross-validate the smoothing on the training part of a prepared corpus, then fit and save the model with the best.

    Returns ``smoothing, rows, correct, accuracy, chosen``.
    """
    train, _ = labelled_parts(corpus, label_col=settings.label_col)
    train = train.persist()
    found = selection.cross_validate(train, settings=settings)
    rows = found.collect()
    chosen = next(r["smoothing"] for r in rows if r["chosen"])
    clf.save_model(clf.fit_classifier(train, replace(settings, smoothing=chosen)), model_path)
    train.unpersist()
    return corpus.sparkSession.createDataFrame(rows, found.schema)


def cross_validate_smoothing(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """``smoothing, rows, correct, accuracy, chosen`` by five-fold cross-validation; saves the model with the chosen one."""
    return choose_smoothing(prepared_corpus(spark, data_dir), model_path or work_folder(spark, "tuned-model"))


CROSS_VALIDATION_SQL = CLASSIFIER_CTES + """,
r AS (SELECT rid, Sentiment AS label, ('0x' || substr(md5('100:' || ItemID), 1, 8))::BIGINT % 5 AS fold FROM c WHERE split = 'train'),
h AS (SELECT unnest([0, 1, 2, 3, 4]) AS held),
a AS (SELECT unnest([0.1, 0.5, 1, 2, 5])::DOUBLE AS a),
fv AS (
  SELECT held, term FROM tok JOIN r USING (rid) JOIN h ON fold <> held GROUP BY held, term HAVING count(DISTINCT rid) >= 5
  QUALIFY row_number() OVER (PARTITION BY held ORDER BY count(*) DESC, term) <= 10000),
fc AS (
  SELECT held, label, count(*) AS rows, row_number() OVER (PARTITION BY held ORDER BY count(*) DESC, label) AS place,
         sum(count(*)) OVER (PARTITION BY held) AS n, count(*) OVER (PARTITION BY held) AS k
  FROM r JOIN h ON fold <> held GROUP BY held, label),
fn AS (SELECT held, label, term, count(*) AS n_ct FROM tok JOIN r USING (rid) JOIN h ON fold <> held JOIN fv USING (held, term) GROUP BY ALL),
fs AS (SELECT held, label, sum(n_ct) AS s FROM fn GROUP BY ALL),
vs AS (SELECT held, count(*) AS v FROM fv GROUP BY held),
fd AS (SELECT rid, held, term, count(*) AS cnt FROM tok JOIN (SELECT rid, fold AS held FROM r) USING (rid) JOIN fv USING (held, term) GROUP BY ALL),
sc AS (
  SELECT rid, a, fc.label, sum(cnt * ln((coalesce(n_ct, 0) + a) / (coalesce(s, 0) + a * v))) AS s
  FROM fd JOIN fc USING (held) JOIN vs USING (held) CROSS JOIN a LEFT JOIN fn USING (held, label, term) LEFT JOIN fs USING (held, label) GROUP BY ALL),
pr AS (
  SELECT r.rid, a.a, r.label, arg_max(fc.label, (ln((fc.rows + a.a) / (n + a.a * k)) + coalesce(sc.s, 0), -place)) AS predicted
  FROM r JOIN fc ON fc.held = r.fold CROSS JOIN a LEFT JOIN sc ON sc.rid = r.rid AND sc.a = a.a AND sc.label = fc.label GROUP BY ALL)
SELECT a AS smoothing, count(*) AS rows, count(*) FILTER (predicted = label) AS correct, correct / rows AS accuracy,
       row_number() OVER (ORDER BY correct DESC, a) = 1 AS chosen
FROM pr GROUP BY a
"""


def compare_classifiers(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """``classifier, test_rows, correct, accuracy, weighted_f1, chosen`` of three classifiers; saves the most accurate."""
    found, best = selection.compare(held_out(spark, data_dir))
    clf.save_model(best, model_path or work_folder(spark, "best-model"))
    return found


def refit_on_all_labels(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """``old_label, new_label, lines``: feed lines by what the saved model and one refitted on all labels predict.

    The new model is saved beside the old one.
    """
    old = saved_model(spark, data_dir)
    path = model_path or work_folder(spark, "refitted-model")
    clf.save_model(clf.fit_classifier(prepared_corpus(spark, data_dir)), path)
    scored = read_table(spark, data_dir, FEED_LINES).select(F.col("line").alias(clf.TEXT_COL))
    # Class numbers may differ between the models, so labels are compared.
    for name, model in (("old_label", old), ("new_label", clf.load_model(path))):
        labels = F.array(*[F.lit(label) for label in clf.model_labels(model)])
        kept = [c for c in scored.columns if c.endswith("_label")]
        scored = clf.score(model, scored).select(clf.TEXT_COL, *kept, F.element_at(labels, F.col("prediction").cast("int") + 1).alias(name))
    return scored.groupBy("old_label", "new_label").agg(F.count(F.lit(1)).alias("lines"))


_LINE_LABELS_SQL = scored_texts_sql(
    "SELECT line_id AS k, line AS txt FROM feed_lines", "SELECT k, label FROM tscored JOIN classes ON label_index = CAST(prediction AS INTEGER)"
)
_SPLIT_RULE_SQL = CLASSIFIER_CTES[CLASSIFIER_CTES.index("CASE WHEN") : CLASSIFIER_CTES.index(" AS split")]
CHANGED_LABELS_SQL = f"""
SELECT o.label AS old_label, n.label AS new_label, count(*) AS lines
FROM ({_LINE_LABELS_SQL}) o JOIN ({_LINE_LABELS_SQL.replace(_SPLIT_RULE_SQL, "'train'")}) n USING (k) GROUP BY ALL
"""
