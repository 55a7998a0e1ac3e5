"""Command-line entry points on the smallest data set."""

from __future__ import annotations

import os

from chirpflow import cli


def test_report_command_prints_rows(spark, sf0001, capsys):
    cli.main(["report", "corpus_class_distribution", "--data-dir", sf0001, "--rows", "5"])
    out = capsys.readouterr().out
    assert "sentiment" in out and "negative" in out


def test_train_then_relay_and_score_once(spark, sf0001, scratch):
    model = f"{scratch}/model"
    cli.main(["train", "--data-dir", sf0001, "--model-dir", model])
    assert os.path.isdir(f"{model}/stages")
    out = f"{scratch}/relay"
    cli.main(["relay", "--input", sf0001, "--output", out, "--model", model, "--once"])
    relayed = spark.read.parquet(f"{out}/records").count()
    scored = spark.read.parquet(f"{out}/scored").count()
    assert relayed == scored > 0
    lines = spark.read.text(f"{out}/lines").count()
    assert lines == relayed
    # A second run over the same folder resumes from the checkpoint: nothing new.
    cli.main(["relay", "--input", sf0001, "--output", out, "--model", model, "--once"])
    assert spark.read.parquet(f"{out}/records").count() == relayed


def test_score_lines_single_file_per_batch(spark, sf0001, scratch):
    model = f"{scratch}/model"
    cli.main(["train", "--data-dir", sf0001, "--model-dir", model])
    out = f"{scratch}/scored"
    cli.main(["score-lines", "--input", sf0001, "--model", model, "--output", out, "--once", "--single-file"])
    parts = [f for f in os.listdir(f"{out}/predictions/batch_id=0") if f.startswith("part-")]
    assert len(parts) == 1
    assert spark.read.parquet(f"{out}/scored").count() == spark.read.parquet(f"{sf0001}/feed_lines.parquet").count()


def test_trending_hashtags_stream_ranks_closed_windows(spark, sf0001, scratch):
    out = f"{scratch}/trending"
    cli.main(["ranked-words", "--input", sf0001, "--output", out, "--hashtags", "--top", "10", "--once"])
    ranked = spark.read.parquet(f"{out}/ranked")
    assert ranked.count() > 0
    assert ranked.where("rank > 10 OR NOT startswith(word, '#')").count() == 0


def test_preview_prints_ten_windowed_lines(spark, sf0001, scratch, capsys):
    out = f"{scratch}/preview"
    cli.main(["preview", "--input", sf0001, "--output", out, "--once"])
    printed = capsys.readouterr().out
    assert "window_start" in printed and "line_id" in printed
    assert spark.read.parquet(f"{out}/preview").count() == 10
