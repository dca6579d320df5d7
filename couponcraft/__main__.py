"""Command line: run a writer job or any single query against a data folder.

    python -m couponcraft import OFFLINE TEST ONLINE PLAN OUT   CSV exports and the plan's Parquet table as a data folder
    python -m couponcraft clean DATA OUT          clean tables and quarantines of the three logs
    python -m couponcraft labels DATA OUT         one label table per split
    python -m couponcraft features DATA OUT [--history feature|label]
    python -m couponcraft train DATA OUT          training union, predictions, feature scores, model
    python -m couponcraft compare FEATURES OUT    AUC without each feature family, from the tables that "features" wrote
    python -m couponcraft query NAME DATA OUT     any batch or streaming query, result written as Parquet

DATA holds ``offline_log``, ``online_log``, ``test_log`` and ``split_plan`` as
Parquet. The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from couponcraft import jobs
from couponcraft.plans import feature_sets, outputs
from couponcraft.sources import logs, sinks
from couponcraft.streaming import jobs as streams


def queries() -> dict:
    """Public query functions of ``couponcraft.jobs`` and the streaming jobs,
    each taking (spark, data_dir)."""
    found = {}
    for module in (jobs, streams):
        for name, fn in vars(module).items():
            if (
                inspect.isfunction(fn)
                and not name.startswith("_")
                and fn.__module__ == module.__name__
                and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="couponcraft", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("clean", "labels", "train"):
        p = sub.add_parser(name)
        p.add_argument("data")
        p.add_argument("out")
    p = sub.add_parser("import")
    for name in ("offline_log", "test_log", "online_log", "plan", "out"):
        p.add_argument(name)
    p = sub.add_parser("features")
    p.add_argument("data")
    p.add_argument("out")
    p.add_argument("--history", choices=("feature", "label"), default="feature")
    p = sub.add_parser("compare")
    p.add_argument("features")
    p.add_argument("out")
    p = sub.add_parser("query")
    p.add_argument("name", choices=list(queries()))
    p.add_argument("data")
    p.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"couponcraft-{args.command}").getOrCreate()
    if args.command == "import":
        files = {name: getattr(args, name) for name in ("offline_log", "test_log", "online_log")}
        logs.import_logs(spark, files, args.out, spark.read.parquet(args.plan))
    elif args.command == "clean":
        outputs.write_clean_offline_log(spark, args.data, args.out)
        outputs.write_clean_online_log(spark, args.data, args.out)
        outputs.write_clean_test_log(spark, args.data, args.out)
    elif args.command == "labels":
        outputs.write_label_tables(spark, args.data, args.out)
    elif args.command == "features":
        outputs.write_feature_tables(spark, args.data, args.out, history=args.history)
    elif args.command == "train":
        outputs.run_training(spark, args.data, args.out)
    elif args.command == "compare":
        sinks.write_table(feature_sets.feature_set_auc(spark.read.parquet(args.features)), f"{args.out}/feature_set_auc")
    else:
        sinks.write_table(queries()[args.name](spark, args.data), f"{args.out}/{args.name}")


if __name__ == "__main__":
    main()
