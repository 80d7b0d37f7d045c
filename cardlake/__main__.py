"""Command line: ``python -m cardlake <command>``.

refresh  rebuild bronze, silver and gold under --root from the raw zone table
report   run one batch job over a tables folder and show its rows
alerts   print high-risk alerts from a Kafka topic until stopped
"""

from __future__ import annotations

import argparse

from cardlake.session import build_session


def _refresh(args) -> None:
    from cardlake.plans.refresh import lakehouse_refresh
    from cardlake.sources.tables import read_table

    spark = build_session("cardlake-refresh")
    gold = lakehouse_refresh(spark, read_table(spark, args.tables, "card_txns"), args.root)
    print(f"gold card-days: {gold.count()}")


def _report(args) -> None:
    from cardlake.plans import jobs

    job = getattr(jobs, args.name, None)
    if job is None or not callable(job):
        raise SystemExit(f"unknown job {args.name}")
    spark = build_session(f"cardlake-{args.name}")
    job(spark, args.tables).show(args.rows, truncate=False)


def _alerts(args) -> None:
    from cardlake.streaming.io import KafkaTopic, console_sink, kafka_stream
    from cardlake.streaming.jobs import alert_query

    spark = build_session("cardlake-alerts")
    topic = KafkaTopic(args.bootstrap, args.topic)
    query = console_sink(alert_query(kafka_stream(spark, topic, "earliest")), args.checkpoint,
                         {"processingTime": args.interval})
    query.awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cardlake")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--tables", required=True)
    r.add_argument("--root", required=True)
    r.set_defaults(run=_refresh)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--rows", type=int, default=20)
    p.set_defaults(run=_report)
    a = sub.add_parser("alerts")
    a.add_argument("--bootstrap", required=True)
    a.add_argument("--topic", default="transactions")
    a.add_argument("--checkpoint", default=None)
    a.add_argument("--interval", default="1 second")
    a.set_defaults(run=_alerts)
    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
