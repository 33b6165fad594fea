"""Command line: ``python -m newsindex <command>`` (or through ``spark-submit``).

Commands:

- ``refresh``: build and write the four daily series for a date range.
- ``land``: land one feed's raw rows of a date range as a partitioned table.
- ``run``: run one job over landed tables or raw archives and write its result as CSV.
- ``stream``: keep one daily series current over an archive as files arrive.
- ``upsert``: recompute the bilateral series over a range and merge it into a
  stored series table in place.
- ``validate``: check a feed's rows and write the clean and quarantine tables.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from newsindex.session import build_session
from newsindex.sources.layouts import DEFAULT_END, DEFAULT_START, FEEDS


def _jobs() -> dict:
    from newsindex.plans import (articles, coverage, events, files, intake, mentions, models, network, panel,
                                 patterns, quality, vintages)
    jobs = {}
    for module in (events, mentions, articles, files, quality, panel, network, models, intake, coverage, patterns,
                   vintages):
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def _source(spark, args):
    from newsindex.sources.feeds import ArchiveSource, TableSource
    if args.archive:
        return ArchiveSource(spark, args.archive)
    return TableSource(spark, args.tables)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="newsindex")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    def with_input(p):
        group = p.add_mutually_exclusive_group(required=True)
        group.add_argument("--tables", help="folder of landed tables")
        group.add_argument("--archive", help="folder holding the events/mentions/gkg archives")
        p.add_argument("--start", default=DEFAULT_START)
        p.add_argument("--end", default=DEFAULT_END)

    p = sub.add_parser("refresh", help="write the four daily series")
    with_input(p)
    p.add_argument("--out", required=True)
    p.add_argument("--a", default="CHN")
    p.add_argument("--b", default="USA")
    p.add_argument("--t", default="ENV")

    p = sub.add_parser("land", help="land a feed as a table partitioned by file day")
    with_input(p)
    p.add_argument("--feed", required=True, choices=sorted(FEEDS))
    p.add_argument("--out", required=True)

    p = sub.add_parser("run", help="run one job over landed tables or raw archives, write CSV")
    p.add_argument("job", help="job name, such as bilateral_index or top_country_pairs")
    with_input(p)
    p.set_defaults(start=None, end=None)
    p.add_argument("--out", required=True, help="output folder (replaced)")
    p.add_argument("--a", help="first country (the acting one in country_pair_extract)")
    p.add_argument("--b", help="second country")
    p.add_argument("--t", help="text that the themes contain")
    p.add_argument("--k", type=int, help="how many to keep in a top-k job")

    p = sub.add_parser("stream", help="keep a daily series (or hourly windows) current")
    p.add_argument("series", choices=["bilateral", "confidence", "theme_tone", "volume", "hourly"])
    p.add_argument("--archive", required=True, help="root folder of the feed's archive")
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--pairs", help="table of (hour, event) counts, for hourly windows")
    p.add_argument("--continuous", action="store_true")

    p = sub.add_parser("upsert", help="merge a recomputed bilateral stretch into a stored series")
    with_input(p)
    p.add_argument("--table", required=True, help="stored series table (partitioned by day)")
    p.add_argument("--a", default="CHN")
    p.add_argument("--b", default="USA")

    p = sub.add_parser("validate", help="write a feed's clean and quarantine tables")
    with_input(p)
    p.add_argument("--feed", required=True, choices=sorted(FEEDS))
    p.add_argument("--clean", required=True)
    p.add_argument("--quarantine", required=True)

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "refresh":
        from newsindex.plans.panel import refresh_daily_series
        report = refresh_daily_series(spark, _source(spark, args), args.out, args.start,
                                      args.end, args.a, args.b, args.t)
        print(json.dumps({"loaded_rows": report.loaded_rows, "written": report.written}))
    elif args.command == "land":
        from newsindex.plans.landing import land_feed
        report = land_feed(_source(spark, args), FEEDS[args.feed], args.out, args.start, args.end)
        print(json.dumps({"rows": report.rows, "written": report.written}))
    elif args.command == "run":
        from newsindex.sources.sinks import write_csv
        jobs = _jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; one of: {', '.join(sorted(jobs))}")
        given = {name: getattr(args, name) for name in ("start", "end", "a", "b", "t", "k")
                 if getattr(args, name) is not None}
        unknown = set(given) - set(inspect.signature(jobs[args.job]).parameters)
        if unknown:
            parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")
        write_csv(jobs[args.job](spark, args.tables or _source(spark, args), **given), args.out)
    elif args.command == "upsert":
        from newsindex.plans.events import bilateral_series
        from newsindex.plans.panel import upsert_series_table
        rows = _source(spark, args).read(FEEDS["events"], args.start, args.end)
        upsert_series_table(bilateral_series(rows, args.a, args.b), args.table)
    elif args.command == "validate":
        from newsindex.operators.validation import validate
        from newsindex.plans import quality
        rules = {"events": quality.event_rules, "mentions": quality.mention_rules,
                 "gkg": quality.article_rules}[args.feed]
        layout = FEEDS[args.feed]
        rows = _source(spark, args).read(layout, args.start, args.end).select(*layout.table_columns)
        quality.write_validated(validate(rows, rules()), args.clean, args.quarantine)
    elif args.command == "stream" and args.series == "hourly":
        from newsindex.streaming.hourly_windows import start_hourly_stream
        if not args.pairs:
            parser.error("hourly windows need --pairs")
        start_hourly_stream(spark, args.archive, args.out, args.pairs, args.checkpoint,
                            available_now=not args.continuous).awaitTermination()
    elif args.command == "stream":
        from newsindex.streaming import series_stream as ss
        series = {"bilateral": ss.bilateral_stream, "confidence": ss.confidence_stream,
                  "theme_tone": ss.theme_stream, "volume": ss.volume_stream}[args.series]()
        query = ss.start_series_stream(spark, series, args.archive, args.out, args.checkpoint,
                                       available_now=not args.continuous)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
