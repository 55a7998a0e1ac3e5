"""Score a text-line stream with a saved classifier, batch by batch.

The model is loaded once and applied to the streaming DataFrame itself
(``model.transform`` on a stream), so scoring runs inside Spark's tasks as JVM
expressions. Each micro-batch then runs the output projection as SQL over a
temporary view of the scored rows, prints its rows and count, and is written
as CSV ``SentimentText,prediction`` with a header into its own batch folder
(replaced when the batch is replayed), plus a Parquet copy that keeps the
line key.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.plans import classifier as clf
from chirpflow.sources import sinks
from chirpflow.streaming.core import batch_folder, start, write_batch_parquet

OUTPUT_PROJECTION_SQL = "SELECT line_id, arrived_at, SentimentText, prediction FROM scored_lines"


def start_line_scoring(
    spark: SparkSession,
    lines: DataFrame,
    model: PipelineModel,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    echo: bool = True,
    single_file: bool = False,
) -> StreamingQuery:
    """Start scoring a ``line_id, arrived_at, line`` stream.

    With ``single_file`` each batch's predictions go to one CSV part file.
    """
    scored = clf.score(model, lines.select("line_id", "arrived_at", F.col("line").alias("SentimentText")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.createOrReplaceTempView("scored_lines")
        out = session.sql(OUTPUT_PROJECTION_SQL).persist()
        try:
            sinks.write_predictions_csv(
                out, batch_folder(f"{out_dir}/predictions", batch_id), header=True, single_file=single_file
            )
            write_batch_parquet(out, f"{out_dir}/scored", batch_id)
            if echo:
                out.select("SentimentText", "prediction").show(truncate=False)
                print(f"Classified in batch {batch_id}: {out.count()}")
        finally:
            out.unpersist()

    return start(scored, "line-scoring", checkpoint, handle, trigger)
