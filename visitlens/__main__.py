"""Command line: run a job, or score a topic until stopped.

    python -m visitlens run <job> <data_dir> [--output PATH]
    python -m visitlens stream --servers HOST:PORT --topic IN --output-topic OUT \
        --model PATH --checkpoint DIR [--kind end_to_end|basic] [--rejects DIR] [--every SECONDS] [--most MESSAGES]

``run`` executes ``visitlens.jobs.<module>.<job>(spark, data_dir)`` and
writes the result as Parquet (or shows it). ``stream`` loads a saved model
once, subscribes to the input topic and publishes one JSON prediction per
accepted message until stopped; a restart with the same checkpoint resumes
after the last committed batch.
"""

from __future__ import annotations

import argparse
import importlib

from visitlens.session import build_session

JOB_MODULES = ("reports", "labels", "ingest", "weights", "models", "streams")


def find_job(name: str):
    """The job function of that name in visitlens.jobs."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"visitlens.jobs.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run a job or a scoring stream."""
    parser = argparse.ArgumentParser(prog="visitlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--model", help="saved model for a scoring job, instead of the one trained last")
    stream = sub.add_parser("stream")
    stream.add_argument("--servers", required=True)
    stream.add_argument("--topic", required=True)
    stream.add_argument("--output-topic", required=True)
    stream.add_argument("--model", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--rejects")
    stream.add_argument("--kind", default="end_to_end", choices=("end_to_end", "basic"))
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--every", type=int, default=10)
    stream.add_argument("--most", type=int, default=1_000_000, help="messages that one micro-batch reads at most")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run":
        result = find_job(args.job)(spark, args.data_dir, **({"model_path": args.model} if args.model else {}))
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(20, truncate=False)
        return

    from visitlens.plans.training import load
    from visitlens.streaming import scoring, sources
    from visitlens.streaming.sinks import FolderSink, TopicSink

    model = load(args.model)
    source = sources.kafka_stream(spark, args.servers, args.topic, args.starting_offsets, args.most)
    rejects = FolderSink(args.rejects or f"{args.checkpoint.rstrip('/')}-rejects", fmt="parquet")
    query = scoring.score_stream(
        source, scoring.model_scorer(model, args.kind), TopicSink(args.servers, args.output_topic),
        rejects, args.checkpoint, output_mode="update" if args.kind == "end_to_end" else "append",
        trigger={"processingTime": f"{args.every} seconds"}, query_name="visitlens-scoring")
    query.awaitTermination()


if __name__ == "__main__":
    main()
