"""Command line: run the bronze, silver and gold jobs.

    python -m brewlayer land   --pages PAGES.parquet --lake LAKE [--run RUN_ID]
    python -m brewlayer fetch  --url URL --lake LAKE
    python -m brewlayer silver --bronze BRONZE --silver SILVER
    python -m brewlayer gold   --silver SILVER --gold GOLD
    python -m brewlayer run    --pages PAGES.parquet --lake LAKE
    python -m brewlayer query  NAME --tables TABLES [--out PATH] [--show N]

``land`` lands one logged fetch run as a raw snapshot under LAKE/bronze; ``fetch``
reads a live paged API instead; ``silver`` rebuilds the silver table from the
newest snapshot; ``gold`` replaces both reports; ``run`` does all of it in order,
stopping at the first failure.  ``query`` runs one job over a folder of input
tables and writes or shows its result.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from .session import build_session


def _queries():
    from .plans import bronze, gold, history, medallion, silver
    from .streaming import jobs
    out = {}
    for module in (bronze, gold, history, medallion, silver, jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if not (callable(fn) and getattr(fn, "__module__", "") == module.__name__) or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.setdefault(name, fn)
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="brewlayer")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("land")
    p.add_argument("--pages", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--run", default=None)
    p = sub.add_parser("fetch")
    p.add_argument("--url", required=True)
    p.add_argument("--lake", required=True)
    p = sub.add_parser("silver")
    p.add_argument("--bronze", required=True)
    p.add_argument("--silver", required=True)
    p = sub.add_parser("gold")
    p.add_argument("--silver", required=True)
    p.add_argument("--gold", required=True)
    p = sub.add_parser("run")
    p.add_argument("--pages", required=True)
    p.add_argument("--lake", required=True)
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", default=None)
    p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session("brewlayer", master=args.master)
    from .plans import medallion
    from .plans.gold import publish_report, top_active_report, type_country_report
    from .sources.parquet import read_partitioned
    from .staging import clear_staged

    if args.command == "land":
        print(medallion.land_run(spark.read.parquet(args.pages), f"{args.lake}/bronze", args.run))
    elif args.command == "fetch":
        from .sources.paged_api import ingest
        print(ingest(spark, args.url, f"{args.lake}/bronze"))
    elif args.command == "silver":
        medallion.run_silver(spark, args.bronze, args.silver)
    elif args.command == "gold":
        silver = read_partitioned(spark, args.silver)
        publish_report(type_country_report(silver), f"{args.gold}/breweries_by_type_country")
        publish_report(top_active_report(silver), f"{args.gold}/top_states_active")
    elif args.command == "run":
        result = medallion.run_medallion(spark.read.parquet(args.pages), args.lake)
        result["type_country"].show(truncate=False)
    elif args.command == "query":
        queries = _queries()
        if args.name not in queries:
            parser.error(f"unknown job {args.name}; known: {', '.join(sorted(queries))}")
        df = queries[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    clear_staged(spark)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
