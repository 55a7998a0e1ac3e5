"""Command-line entry points for the batch and streaming jobs.

    python -m chirpflow.cli prepare  --export EXPORT.csv --output PREPARED_DIR
    python -m chirpflow.cli train    --data-dir DATA --model-dir MODEL
    python -m chirpflow.cli relay    --input LANDING --output OUT [--model MODEL] [--cap 1999] [--once]
    python -m chirpflow.cli score-lines   --input LANDING --model MODEL --output OUT [--once]
    python -m chirpflow.cli word-counts   --input LANDING --output OUT [--once]
    python -m chirpflow.cli record-counts --input LANDING --output OUT [--once]
    python -m chirpflow.cli tune     --corpus-csv PREPARED_DIR --model-dir MODEL
    python -m chirpflow.cli dedupe        --input LANDING --output OUT [--once]
    python -m chirpflow.cli late-counts   --input LANDING --output OUT [--once]
    python -m chirpflow.cli live-counts   --input LANDING --output OUT [--delay "1 minute"] [--once]
    python -m chirpflow.cli ranked-words  --input LANDING --output OUT [--hashtags] [--top 10] [--once]
    python -m chirpflow.cli preview       --input LANDING --output OUT [--once]
    python -m chirpflow.cli report NAME --data-dir DATA [--rows 20]

Streaming commands read a landing folder, keep their checkpoint in
``OUT/_checkpoint`` (so a restarted command resumes where it stopped) and run a
micro-batch every 10 seconds until stopped; ``--once`` processes what is
present and exits. Counts take ``--delay``, how late a row may come, and print the
number of rows that came later. A saved model is loaded once when the stream starts.
"""

from __future__ import annotations

import argparse

from chirpflow.session import build_session


def _streaming(args, name: str):
    from chirpflow.sources.tables import read_table_stream
    from chirpflow.streaming.core import LIVE_TRIGGER, REPLAY_TRIGGER

    spark = build_session(f"chirpflow-{name}")
    trigger = REPLAY_TRIGGER if args.once else LIVE_TRIGGER
    checkpoint = f"{args.output.rstrip('/')}/_checkpoint"
    return spark, trigger, checkpoint, read_table_stream


def _wait(query) -> None:
    from chirpflow.streaming.core import run_reporting

    run_reporting(query)


def cmd_prepare(args) -> None:
    from chirpflow.operators.corpus import prepare_corpus
    from chirpflow.sources import corpus_csv

    spark = build_session("chirpflow-prepare")
    corpus_csv.write_prepared_corpus(prepare_corpus(corpus_csv.read_raw_export_csv(spark, args.export)), args.output)


def cmd_train(args) -> None:
    from chirpflow.plans.training import main as train_main

    train_main(["--data-dir", args.data_dir, "--model-dir", args.model_dir])


def cmd_tune(args) -> None:
    from chirpflow.jobs.selection_jobs import choose_smoothing
    from chirpflow.sources import corpus_csv

    spark = build_session("chirpflow-tune")
    choose_smoothing(corpus_csv.read_prepared_corpus(spark, args.corpus_csv), args.model_dir).show()


def cmd_relay(args) -> None:
    from chirpflow.plans.classifier import load_model
    from chirpflow.streaming import relay

    spark, trigger, checkpoint, stream = _streaming(args, "relay")
    model = load_model(args.model) if args.model else None
    query, limiter = relay.start_relay(
        spark, stream(spark, args.input, "status_json"), args.output, checkpoint, trigger, model=model, cap=args.cap,
        single_file=args.single_file,
    )
    # What has landed is read to its end, since its files may be out of order; a live relay stops at the cap.
    relay.run_until_cap(query, None if args.once else limiter)


def cmd_score_lines(args) -> None:
    from chirpflow.plans.classifier import load_model
    from chirpflow.streaming import scoring

    spark, trigger, checkpoint, stream = _streaming(args, "score-lines")
    model = load_model(args.model)
    lines = stream(spark, args.input, "feed_lines")
    _wait(scoring.start_line_scoring(spark, lines, model, args.output, checkpoint, trigger, single_file=args.single_file))


def cmd_word_counts(args) -> None:
    from chirpflow.streaming import counts

    spark, trigger, checkpoint, stream = _streaming(args, "word-counts")
    _wait(counts.start_word_counts(stream(spark, args.input, "feed_lines"), "arrived_at", "line", args.output, checkpoint, trigger, args.delay))


def cmd_record_counts(args) -> None:
    from chirpflow.streaming import counts

    spark, trigger, checkpoint, stream = _streaming(args, "record-counts")
    _wait(counts.start_record_counts(stream(spark, args.input, "feed_lines"), "arrived_at", args.output, checkpoint, trigger, args.delay))


def cmd_dedupe(args) -> None:
    from chirpflow.streaming import dedupe

    spark, trigger, checkpoint, stream = _streaming(args, "dedupe")
    _wait(dedupe.start_dedupe(stream(spark, args.input, "statuses"), args.output, checkpoint, trigger))


def cmd_late_counts(args) -> None:
    from chirpflow.streaming import late_counts

    spark, trigger, checkpoint, stream = _streaming(args, "late-counts")
    _wait(late_counts.start_corrected_counts(stream(spark, args.input, "statuses"), args.output, checkpoint, trigger))


def cmd_live_counts(args) -> None:
    from chirpflow.streaming import late_counts

    spark, trigger, checkpoint, stream = _streaming(args, "live-counts")
    _wait(late_counts.start_bounded_counts(stream(spark, args.input, "statuses"), args.output, checkpoint, args.delay, trigger))


def cmd_ranked_words(args) -> None:
    from chirpflow.streaming import counts

    spark, trigger, checkpoint, stream = _streaming(args, "ranked-words")
    query = counts.start_ranked_words(
        stream(spark, args.input, "feed_lines"), "arrived_at", "line", args.output, checkpoint, trigger,
        args.delay, top=args.top, hashtags_only=args.hashtags,
    )
    _wait(query)


def cmd_preview(args) -> None:
    from chirpflow.streaming import counts

    spark, trigger, checkpoint, stream = _streaming(args, "preview")
    _wait(counts.start_preview(stream(spark, args.input, "feed_lines"), "arrived_at", args.output, checkpoint, trigger))


def cmd_report(args) -> None:
    from chirpflow.jobs import corpus_jobs, line_jobs, model_jobs, review_jobs, selection_jobs, status_jobs, window_jobs

    spark = build_session(f"chirpflow-{args.name}")
    for module in (corpus_jobs, model_jobs, status_jobs, line_jobs, window_jobs, selection_jobs, review_jobs):
        job = getattr(module, args.name, None)
        if callable(job):
            job(spark, args.data_dir).show(args.rows, truncate=False)
            return
    raise SystemExit(f"unknown report: {args.name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chirpflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("prepare", help="cut the raw CSV export to the prepared corpus CSV")
    p.add_argument("--export", required=True)
    p.add_argument("--output", required=True)
    p.set_defaults(func=cmd_prepare)

    p = sub.add_parser("train", help="train, save and evaluate the classifier")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--model-dir", required=True)
    p.set_defaults(func=cmd_train)

    p = sub.add_parser("tune", help="choose the smoothing by cross-validation and save the model fitted with it")
    p.add_argument("--corpus-csv", required=True, help="prepared corpus")
    p.add_argument("--model-dir", required=True)
    p.set_defaults(func=cmd_tune)

    for name, func, needs_model in (
        ("relay", cmd_relay, False),
        ("score-lines", cmd_score_lines, True),
        ("word-counts", cmd_word_counts, False),
        ("record-counts", cmd_record_counts, False),
        ("dedupe", cmd_dedupe, False),
        ("late-counts", cmd_late_counts, False),
        ("live-counts", cmd_live_counts, False),
        ("ranked-words", cmd_ranked_words, False),
        ("preview", cmd_preview, False),
    ):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="landing folder of the stream")
        p.add_argument("--output", required=True, help="output folder (holds the checkpoint)")
        p.add_argument("--once", action="store_true", help="process what is present, then stop")
        if name == "relay":
            p.add_argument("--model", help="saved classifier; when given, relayed posts are also scored")
            p.add_argument("--cap", type=int, default=None, help="stop after relaying this many posts")
        elif needs_model:
            p.add_argument("--model", required=True, help="saved classifier folder")
        if name in ("word-counts", "record-counts", "ranked-words", "live-counts"):
            p.add_argument("--delay", default="1 minute", help="how late a row may come and still be counted")
        if name == "ranked-words":
            p.add_argument("--hashtags", action="store_true", help="rank only words starting with #")
            p.add_argument("--top", type=int, default=None, help="keep this many ranks per window")
        if name in ("relay", "score-lines"):
            p.add_argument("--single-file", action="store_true", help="write each batch's predictions as one file")
        p.set_defaults(func=func)

    p = sub.add_parser("report", help="run one report job and show its rows")
    p.add_argument("name")
    p.add_argument("--data-dir", required=True)
    p.add_argument("--rows", type=int, default=20)
    p.set_defaults(func=cmd_report)

    args = parser.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main()
