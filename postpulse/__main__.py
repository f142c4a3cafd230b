"""Run one job from the command line.

    python -m postpulse JOB DATA_DIR [--set NAME=VALUE ...] [--keep-running]
                        [--out PATH] [--rows N] [--master URL]

JOB is the name of a job function without its ``_job`` suffix (for example
``score_crawl_share`` or ``dashboard_sentiment_tally``); ``--list`` prints the
names.  Without ``--out`` the first rows are shown; with it the result is
written as Parquet to PATH, which must not exist yet.  ``--set`` passes a job one of
its folders, for example ``--set run_dir=/data/run``.  ``--keep-running`` lets
``stream_score_to_store`` run a micro-batch every ten seconds until it is stopped.
Jobs that start from files (``train_from_csv``, ``score_csv``) take their path as DATA_DIR.
"""

from __future__ import annotations

import argparse
import inspect

from postpulse.plans import io_jobs, labelled_jobs, model_jobs, post_jobs, store_jobs, text_jobs, trend_jobs
from postpulse.session import build_session
from postpulse.streaming import jobs as stream_jobs

JOB_MODULES = (text_jobs, labelled_jobs, model_jobs, post_jobs, store_jobs, trend_jobs, stream_jobs,
               io_jobs)


def available_jobs() -> dict:
    """Job name -> function, for every ``*_job`` function of the job modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--keep-running", action="store_true")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    settings = dict(pair.split("=", 1) for pair in args.set if "=" in pair)
    if args.keep_running:
        settings["keep_running"] = True
    if len(settings) < len(args.set) or not settings.keys() <= inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} takes {inspect.signature(jobs[args.job])}")
    spark = build_session(f"postpulse-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir, **settings)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
