"""Command-line runner: every job starts on its own with input and output
paths and its limits as arguments.

    python -m eventlens.jobs top_categories --input /data/tables --output /out/top --param n=10
    python -m eventlens.jobs ingest_visit_actions --input /data --output /out/visits --rejects /out/bad
    python -m eventlens.jobs --list
    python -m eventlens.jobs hot_items --stream --input /incoming/behavior --output /out/hot \
        --state /state/hot --checkpoint /ckpt/hot --continuous

Results are written as Parquet unless ``--format`` says otherwise. Jobs with
side outputs (rejects, late rows, timeouts, unmatched payments, routes) write
them next to the main output as described by ``--help``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import os
import sys

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventlens.plans import ads, behavior, fraud, orders, readings, recommend, storage, visits, weblog

PLAN_MODULES = [visits, weblog, behavior, ads, fraud, readings, orders, recommend, storage]


def registry() -> dict:
    """All job functions of the plan modules by name."""
    jobs = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


def _coerce(fn, params: list[str]) -> dict:
    sig = inspect.signature(fn)
    out = {}
    for item in params:
        key, _, raw = item.partition("=")
        default = sig.parameters[key].default if key in sig.parameters else None
        if raw.lower() in ("none", "null"):
            out[key] = None
        elif isinstance(default, bool):
            out[key] = raw.lower() in ("1", "true", "yes")
        elif isinstance(default, int) or (default is None and raw.lstrip("-").isdigit()):
            out[key] = int(raw)
        elif isinstance(default, float):
            out[key] = float(raw)
        else:
            out[key] = raw
    return out


def write(df: DataFrame, path: str, fmt: str, mode: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "text":
        if len(df.columns) != 1:
            df = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
            writer = df.write.mode(mode)
        writer.text(path)
    else:
        writer.format(fmt).save(path)


def _side(args, name: str) -> str:
    return os.path.join(args.side or os.path.dirname(os.path.normpath(args.output)), name)


def run(args) -> dict:
    """Run one job as described by parsed ``args``; returns a small summary."""
    from eventlens.session import get_session
    from eventlens.sources import files
    from eventlens.sources.tables import read_table

    spark = get_session(args.master, app_name=f"eventlens-{args.job}")
    fn = registry()[args.job]
    params = _coerce(fn, args.param or [])
    job, out, fmt, mode = args.job, args.output, args.format, args.mode
    summary = {"job": job, "output": out}

    if job == "ingest_visit_actions":
        from eventlens.sources.visits import ingest_visit_actions, read_visit_text, write_visit_table
        raw = read_visit_text(spark, args.text_input, args.sep or "_") if args.text_input else \
            read_table(spark, args.input, "visit_actions")
        clean, rejects = ingest_visit_actions(raw)
        write_visit_table(clean, out, mode)
        rejects.write.mode(mode).json(args.rejects or _side(args, "rejects"))
        return summary
    if job in ("load_rules", "load_transactions"):
        from eventlens.operators.fraud import parse_rules
        from eventlens.sources.payments import load_transactions
        if job == "load_rules":
            good, bad = parse_rules(read_table(spark, args.input, "rule_updates"))
        else:
            good, bad = load_transactions(read_table(spark, args.input, "transactions"))
        write(good, out, fmt, mode)
        bad.write.mode(mode).json(args.rejects or _side(args, "rejects"))
        return summary
    if job == "clean_access_log":
        lines = read_table(spark, args.input, "access_lines")
        written = Observation("written")
        kept = fn(spark, args.input).observe(written, F.count(F.lit(1)).alias("rows"))
        files.write_delimited(kept, out, sep=" ", mode=mode)
        total, n_kept = lines.count(), written.get["rows"]
        summary.update(kept=n_kept, dropped=total - n_kept)
        return summary
    if job == "word_count":
        counts = fn(spark, args.input)
        files.write_lines(counts.select(F.concat_ws("\t", "word", F.col("occurrences").cast("string"))
                                        .alias("v")), "v", out, mode)
        return summary
    if job == "inverted_index":
        from eventlens.operators.text import postings_lines
        files.write_lines(postings_lines(fn(spark, args.input)), "value", out, mode)
        return summary
    if job == "route_urls":
        files.write_routed(fn(spark, args.input, **params), "route", "url", out)
        return summary
    if job == "export_delimited":
        visits_df = read_table(spark, args.input, "visit_actions")
        files.write_delimited(visits_df, out, params.get("sep", "_"), args.codec or "none", mode)
        return summary
    if job == "fraud_alerts":
        alerts = fn(spark, args.input, **params)
        files.write_lines(alerts.select(F.to_json(F.struct(*alerts.columns)).alias("v")), "v", out, mode)
        return summary
    if job == "top_sessions_per_category":
        write(visits.top_categories(spark, args.input, params.get("n", 10)), os.path.join(out, "categories"), fmt, mode)
        write(fn(spark, args.input, **params), os.path.join(out, "sessions"), fmt, mode)
        return summary
    if job == "load_catalog":
        from eventlens.operators.recommend import stored_ratings
        write(fn(spark, args.input), os.path.join(out, "products"), fmt, mode)
        write(stored_ratings(read_table(spark, args.input, "ratings")), os.path.join(out, "ratings"), fmt, mode)
        return summary
    if job == "als_train":
        from eventlens.operators.recommend import als_model
        model = als_model(read_table(spark, args.input, "ratings"),
                          **{k: v for k, v in params.items() if k in ("rank", "iterations", "reg", "seed")})
        model.save(os.path.join(out, "model"))
        write(fn(spark, args.input, **params), os.path.join(out, "factors"), fmt, mode)
        return summary

    result = fn(spark, args.input, **params)
    # Side outputs by a status column: dropped, timed-out and unmatched rows.
    side_status = {"late_data_routing": ("status", ["dropped"]),
                   "order_timeout": ("status", ["timeout"]),
                   "order_pay_pattern": ("status", ["timeout"]),
                   "reconcile_payments": ("status", ["unmatched_pay", "unmatched_receipt"])}
    if job in side_status:
        col, values = side_status[job]
        write(result.where(~F.col(col).isin(values)), out, fmt, mode)
        for v in values:
            write(result.where(F.col(col) == v), _side(args, v), fmt, mode)
        return summary
    write(result, out, fmt, mode)
    return summary


STREAM_JOBS = {
    # name: (streaming function, whether it needs a --state folder); the
    # output is a stored table or an output folder, as the function says.
    "behavior_running_totals": ("behavior_running_totals", False),
    "daily_ad_counts": ("daily_ad_counts", False),
    "latest_ratings_upsert": ("latest_ratings_upsert", False),
    "ad_message_relay": ("ad_message_relay", False),
    "order_timeout": ("order_timeout", False),
    "click_blacklist": ("click_blacklist", False),
    "hot_items": ("hot_items_exact", True),
    "hot_pages": ("hot_pages_exact", True),
}


def run_stream(args) -> dict:
    """Start a streaming job over files arriving under ``--input``; with
    ``--continuous`` it keeps running, otherwise it processes what is there
    and stops. ``--checkpoint`` (and ``--state`` where the job keeps its own
    state) make a restart continue where it stopped."""
    from eventlens.session import get_session
    from eventlens.streaming import jobs as stream_jobs

    if args.job not in STREAM_JOBS:
        raise SystemExit(f"no streaming form for {args.job}; streaming jobs: {', '.join(sorted(STREAM_JOBS))}")
    if not args.checkpoint:
        raise SystemExit("--checkpoint is required for streaming jobs")
    spark = get_session(args.master, app_name=f"eventlens-stream-{args.job}")
    fn_name, needs_state = STREAM_JOBS[args.job]
    fn = getattr(stream_jobs, fn_name)
    params = _coerce(fn, args.param or [])
    src = args.input.rstrip("/") + "/*"
    kwargs = dict(params, once=not args.continuous)
    if needs_state:
        if not args.state:
            raise SystemExit("--state is required for this streaming job")
        query = fn(spark, src, args.state, args.output, args.checkpoint, **kwargs)
    else:
        query = fn(spark, src, args.output, args.checkpoint, **kwargs)
    query.awaitTermination()
    return {"job": args.job, "output": args.output, "stream": True}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--input", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--text-input", help="delimited text input, where a job reads raw text")
    parser.add_argument("--sep", help="separator of --text-input")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--side", help="folder for side outputs (default: beside --output)")
    parser.add_argument("--rejects", help="folder for rejected input rows")
    parser.add_argument("--format", default="parquet", help="parquet, orc, json, csv or text")
    parser.add_argument("--mode", default="overwrite", help="overwrite, append, error or ignore")
    parser.add_argument("--codec", help="none, gzip, bzip2 or deflate (text exports)")
    parser.add_argument("--param", action="append", help="job limit or option as name=value")
    parser.add_argument("--master", default=None, help="Spark master; default: the submitter's")
    parser.add_argument("--stream", action="store_true", help="run the streaming form over arriving files")
    parser.add_argument("--checkpoint", help="streaming checkpoint folder (shared storage on a cluster)")
    parser.add_argument("--state", help="state folder of streaming jobs that keep their own state")
    parser.add_argument("--continuous", action="store_true", help="keep a streaming job running")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(registry().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.input or not args.output:
        parser.error("--input and --output are required")
    print(json.dumps(run_stream(args) if args.stream else run(args)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
