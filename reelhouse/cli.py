"""Command-line entry points for the scheduled jobs, for use with ``spark-submit``.

    spark-submit --py-files reelhouse.zip reelhouse/cli.py ingest --feed /landing/2024-06-28 --lake /lake/titles
    spark-submit --py-files reelhouse.zip reelhouse/cli.py publish --lake /lake/titles --target /warehouse
    spark-submit --py-files reelhouse.zip reelhouse/cli.py refresh --landing /landing --day 2024-06-28 \
        --lake lake.by_day --schema analytics
    spark-submit --py-files reelhouse.zip reelhouse/cli.py stream-ingest --landing /landing \
        --lake /lake/stream --checkpoint /ckpt/ingest
    spark-submit --py-files reelhouse.zip reelhouse/cli.py impute --source /passengers.csv --target /out

The session comes from ``spark-submit`` (cluster, memory, ``spark.checkpoint.dir``);
nothing here overrides it.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import date

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reelhouse")
    sub = p.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="clean delivered feed CSVs into the lake")
    ing.add_argument("--feed", required=True, help="landing folder or file of feed CSVs")
    ing.add_argument("--lake", required=True, help="lake folder or catalog table")
    ing.add_argument("--replace", action="store_true", help="replace the release months present in a catalog table instead of appending")
    ing.add_argument("--quarantine", help="target folder for the rejected-lines table")
    ing.add_argument("--single-line", action="store_true", help="feed has no embedded newlines; split large files")

    pub = sub.add_parser("publish", help="rebuild ranked_titles, top_titles and title_genres from the lake")
    pub.add_argument("--lake", required=True)
    pub.add_argument("--target", required=True, help="warehouse folder or schema")
    pub.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
    pub.add_argument("--format", default="parquet", help="writer format, e.g. a warehouse connector")
    pub.add_argument("--option", action="append", default=[], help="writer option key=value")
    pub.add_argument("--ranked-by-month", action="store_true", help="lay out ranked_titles in year/month folders")

    day = sub.add_parser("refresh", help="load feed days into the lake and publish the three tables of a schema")
    day.add_argument("--landing", required=True, help="folder holding feed_day=<day> folders of feed CSVs")
    day.add_argument("--day", required=True, action="append", type=date.fromisoformat, help="repeat for several days")
    day.add_argument("--lake", required=True, help="catalog table of a lake that is loaded by feed day")
    day.add_argument("--schema", required=True)
    day.add_argument("--mode", choices=["overwrite", "append"], default="overwrite")

    com = sub.add_parser("compact", help="merge the small files of each release month of the lake")
    com.add_argument("--lake", required=True, help="catalog table of the lake")

    st = sub.add_parser("stream-ingest", help="ingest newly landed feed files once, then stop")
    st.add_argument("--landing", required=True)
    st.add_argument("--lake", required=True, help="lake root of the streaming sink (not the batch lake)")
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--max-files-per-trigger", type=int)

    imp = sub.add_parser("impute", help="fill numeric passenger gaps with upper medians and export CSV")
    imp.add_argument("--source", required=True)
    imp.add_argument("--target", required=True)
    imp.add_argument("--columns", default="age,fare,parch,pclass,sib_sp,survived")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reelhouse-{args.command}").getOrCreate()
    if args.command == "ingest":
        from reelhouse.plans.ingest import ingest_feed

        report = ingest_feed(
            spark,
            args.feed,
            args.lake,
            mode="replace_partitions" if args.replace else "append",
            multi_line=not args.single_line,
            quarantine_target=args.quarantine,
        )
        print(json.dumps({"rows_in": report.rows_in, "rows_kept": report.rows_kept, "rows_dropped": report.rows_dropped}))
    elif args.command == "publish":
        from reelhouse.plans.marts import publish_marts

        options = dict(o.split("=", 1) for o in args.option)
        counts = publish_marts(
            spark, args.lake, args.target, mode=args.mode, fmt=args.format, options=options,
            ranked_by_month=args.ranked_by_month,
        )
        print(json.dumps({r["mart"]: r["rows"] for r in counts.collect()}))
    elif args.command == "refresh":
        from reelhouse.plans.ingest import refresh_catalogue

        for day, report in refresh_catalogue(spark, args.landing, args.day, args.lake, args.schema, args.mode).items():
            print(json.dumps({"feed_day": str(day), "rows_in": report.rows_in, "rows_kept": report.rows_kept}))
    elif args.command == "compact":
        from reelhouse.sources.lake import compact_lake

        compact_lake(spark, args.lake).show()
    elif args.command == "stream-ingest":
        from reelhouse.streaming.jobs import incremental_feed_ingest

        incremental_feed_ingest(spark, args.landing, args.lake, args.checkpoint, args.max_files_per_trigger)
    elif args.command == "impute":
        from reelhouse.plans.passengers import impute_csv_table

        impute_csv_table(spark, args.source, args.target, [c.strip() for c in args.columns.split(",")])
    return 0


if __name__ == "__main__":
    sys.exit(main())
