"""Run one job from the command line.

    python -m newsriver <job> <data_dir> [--out PATH] [--show N] [--master URL]

``<job>`` is a function name from ``newsriver.plans`` (for example
``top_publishers`` or ``enrich_articles_backfill``).  With ``--out`` the
result is written as Parquet; otherwise the first rows are shown.  Under
``spark-submit`` the session comes from the submit options.
"""

from __future__ import annotations

import argparse
import inspect

from newsriver.plans import bus, enrich, feeds, index, retrieval, training

MODULES = [bus, feeds, index, retrieval, training, enrich]


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plans modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="newsriver")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; one of: {', '.join(sorted(registry))}")
    from newsriver.session import build_session

    spark = build_session(args.master) if args.master else build_session()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
