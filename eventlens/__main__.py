"""Command line: ``python -m eventlens <command> ...`` (or through ``spark-submit``).

Commands:

- ``stream``: land the topics (Kafka, or stored envelopes) and run the rollups.
- ``hourly``: the hourly chain at ``--as-of``: audits, KPI upsert, KPI anomalies, run metadata.
- ``backfill``: KPIs for every hour and the anomaly score of each.
- ``suite``: a source's shipped check suite, with its summary and channel decisions.
- ``retention``: rewrite the landed tables without rows past their keep period.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _time(text: str) -> datetime:
    t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="eventlens")
    sub = p.add_subparsers(dest="command", required=True)
    s = sub.add_parser("stream")
    s.add_argument("--kafka-servers")
    s.add_argument("--envelopes", help="stored envelopes to replay instead of Kafka")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoints", required=True)
    s.add_argument("--trigger", default="5 seconds")
    s.add_argument("--once", action="store_true", help="drain what is there and stop")
    for name in ("hourly", "backfill", "suite", "retention"):
        c = sub.add_parser(name)
        c.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
        c.add_argument("--out", required=True)
        if name in ("hourly", "suite", "retention"):
            c.add_argument("--as-of", type=_time, required=True)
        if name == "suite":
            c.add_argument("--source", default="user_activity",
                           choices=["user_activity", "iot_sensors", "transactions"])
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"eventlens-{args.command}").getOrCreate()
    from eventlens.session import prepare

    prepare(spark)
    if args.command == "stream":
        from eventlens.streaming import jobs
        from eventlens.streaming.pipeline import start_pipeline
        from eventlens.streaming.sources import TopicSource

        if args.kafka_servers:
            source = TopicSource("kafka", topics=("user-activity", "iot-sensors", "transactions"),
                                 options={"kafka.bootstrap.servers": args.kafka_servers})
        else:
            source = TopicSource(path=args.envelopes)
        trigger = jobs.Trigger(available_now=args.once, interval=args.trigger)
        queries = start_pipeline(spark, source, args.out, args.checkpoints, trigger)
        if args.once:
            jobs.await_all(queries)
        else:
            spark.streams.awaitAnyTermination()
        return

    from eventlens.plans import jobs as batch
    from eventlens.sources.tables import ACTIVITY_LOG, read_table

    if args.command == "hourly":
        batch.run_hourly_batch(spark, read_table(spark, args.tables, ACTIVITY_LOG), args.as_of,
                               args.out).show()
    elif args.command == "backfill":
        batch.run_kpi_backfill(spark, read_table(spark, args.tables, ACTIVITY_LOG), args.out).show()
    elif args.command == "suite":
        df = read_table(spark, args.tables, batch.SUITE_TABLES[args.source])
        batch.run_quality_suite(spark, df, args.source, args.as_of, args.out).show(truncate=False)
    elif args.command == "retention":
        batch.run_retention(spark, args.tables, args.as_of, args.out).show()


if __name__ == "__main__":
    main()
