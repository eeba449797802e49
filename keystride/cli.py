"""Register, run and monitor crawls from the command line."""

import argparse
import importlib
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keystride.crawl import requests
from keystride.crawl.crawler import Crawler
from keystride.crawl.jobs import Job, set_boundaries, register, register_threads
from keystride.crawl.pruning import prune_log
from keystride.crawl.store import CrawlStore
from keystride.crawl.tasks import get_runnable_workloads, run_due_tasks
from keystride.operators.splits import EvenSplit
from keystride.session import build_session
from keystride.sources import published
from keystride.views import create_store_views

DONE, FAILED, UNFINISHED = 0, 1, 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 0 on success, 1 on failure and 3 if the run stopped at its deadline."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keystride").setLevel(logging.INFO)
    return args.action(spark or build_session(), args) or DONE


def _build_parser() -> argparse.ArgumentParser:
    store, name, threads, app, boundaries, key = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    store.add_argument(
        "--store",
        required=True,
        help="shared folder with the registry, the log and the queue",
    )
    name.add_argument("name", help="a job's name, or a title")
    threads.add_argument(
        "--threads", action="store_true", help="mean all threads of the title"
    )
    app.add_argument(
        "--app",
        required=True,
        help="module whose function crawler(store) returns a Crawler",
    )
    boundaries.add_argument(
        "--start", type=json.loads, help="start boundary as a JSON array, excluded"
    )
    boundaries.add_argument(
        "--end", type=json.loads, help="end boundary as a JSON array, included"
    )
    key.add_argument(
        "--key",
        nargs="+",
        default=[],
        help="the table's key columns, if it has upserts or deletes",
    )

    parser = argparse.ArgumentParser(prog="keystride", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        command: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    register_cmd = add_command("register", _register, store, name, boundaries)
    register_cmd.add_argument(
        "--source", required=True, help="work source, as schema.table"
    )
    register_cmd.add_argument(
        "--ordinals",
        required=True,
        nargs="+",
        help="key columns, most significant first",
    )
    register_cmd.add_argument(
        "--handler", required=True, help="handler, as schema.name"
    )
    register_cmd.add_argument(
        "--chunk-size", required=True, type=int, help="distinct keys per chunk"
    )
    register_cmd.add_argument(
        "--throttle", type=float, help="seconds of pause per chunk"
    )
    register_cmd.add_argument(
        "--split",
        type=int,
        metavar="N",
        help="register N threads with even shares from start to end",
    )

    run_cmd = add_command("run", _run, store, name, threads, app)
    run_cmd.add_argument(
        "--minutes",
        type=_deadline,
        dest="deadline",
        help="stop between chunks after this long",
    )
    run_cmd.add_argument(
        "--follow",
        action="store_true",
        help="pick up rows that are added during the run",
    )

    enqueue_cmd = add_command("enqueue", _enqueue, store, name, threads)
    enqueue_cmd.add_argument(
        "--minutes",
        required=True,
        type=_deadline,
        dest="deadline",
        help="time until the deadline",
    )

    add_command("run-tasks", _run_tasks, store, app)
    add_command("set-boundaries", _set_boundaries, store, name, boundaries)
    add_command("reset", _reset_log, store, name, threads)
    add_command("delete-threads", _delete_threads, store, name)

    compact_cmd = add_command("compact", _compact, store, key)
    compact_cmd.add_argument(
        "--table",
        help="a further table of the store, such as a target, instead of its own three",
    )

    publish_cmd = add_command("publish", _publish, store, key)
    publish_cmd.add_argument("table", help="a table of the store, such as a target")
    publish_cmd.add_argument(
        "--name", required=True, help="its name in Spark's catalog"
    )
    publish_cmd.add_argument(
        "--out", required=True, help="folder under which each build gets a subfolder"
    )

    prune_cmd = add_command("prune-log", _prune_log, store)
    prune_cmd.add_argument(
        "--days", required=True, type=float, help="keep the rows of this many days"
    )

    show_cmd = add_command("show", _show_table, store)
    show_cmd.add_argument(
        "view", nargs="?", default="crawl_progress", help="default: crawl_progress"
    )
    show_cmd.add_argument(
        "--where", default="true", help="SQL condition on the view's rows"
    )
    show_cmd.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )

    job_cmd = add_command("job", _run_builtin_job)
    job_cmd.add_argument(
        "function",
        help="module and function in keystride.queries, such as monitoring.log_runs",
    )
    job_cmd.add_argument(
        "--data", required=True, help="folder with the standard tables"
    )
    job_cmd.add_argument("--out", required=True, help="new folder for the result")
    return parser


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a job, or a title with several threads."""
    job = Job(
        args.name,
        args.source,
        args.ordinals,
        args.handler,
        args.chunk_size,
        args.throttle,
        args.start,
        args.end,
    )
    store = CrawlStore(spark, args.store)
    if args.split is None:
        register(store, job)
    elif args.start is None or args.end is None:
        raise ValueError("--split needs --start and --end")
    else:
        register_threads(
            store,
            job,
            EvenSplit(args.start[0], args.end[0], args.split, args.start[1:]).borders(),
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a job, or all threads of a title, resuming from the last logged position."""
    crawler = _load_crawler(spark, args)
    report = (crawler.run_threads if args.threads else crawler.run)(
        args.name, args.deadline, args.follow
    )
    print(report)
    return DONE if report.finished else UNFINISHED


def _enqueue(spark: SparkSession, args: argparse.Namespace) -> int:
    """Queue a background run."""
    queued_df = requests.enqueue(
        CrawlStore(spark, args.store),
        _build_request(spark, "enqueue", args, args.deadline),
    )
    return FAILED if queued_df.isEmpty() else DONE


def _run_tasks(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run every queued task that is due."""
    crawler = _load_crawler(spark, args)
    outcomes_df = run_due_tasks(
        crawler.store, get_runnable_workloads(crawler), crawler.runner
    )
    counts = dict(outcomes_df.groupBy("outcome").count().collect())
    print(counts)
    return FAILED if "failed" in counts else DONE


def _set_boundaries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace both boundaries of a job; an omitted boundary is cleared."""
    set_boundaries(CrawlStore(spark, args.store), args.name, args.start, args.end)


def _reset_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clear a log so that the next run starts from the beginning."""
    requests.reset_logs(
        CrawlStore(spark, args.store), _build_request(spark, "reset", args)
    )


def _delete_threads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unregister all threads of a title and delete their logs and tasks."""
    requests.delete_threads(
        CrawlStore(spark, args.store),
        requests.request(spark, "delete_threads", args.name),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the store's tables and list the obsolete directories. Use only while no jobs are running."""
    store = CrawlStore(spark, args.store)
    for table in (
        [store.table(args.table, key=args.key)]
        if args.table
        else [store.jobs, store.log, store.tasks]
    ):
        for obsolete_dir in table.purge():
            print(obsolete_dir)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table snapshot as plain Parquet, register it in the catalog, and print the output directory."""
    snapshot_df = CrawlStore(spark, args.store).table(args.table, key=args.key).read()
    print(published.publish(snapshot_df, args.name, parent=args.out))


def _prune_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prune old log rows and list the obsolete directories. Use only while no jobs are running."""
    for path in prune_log(
        CrawlStore(spark, args.store).log, datetime.now(UTC) - timedelta(days=args.days)
    ):
        print(path)


def _show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a table or report from the store."""
    views = create_store_views(CrawlStore(spark, args.store))
    if args.view not in views:
        raise LookupError(f"there is no view {args.view!r}; choose from {views}")
    spark.table(args.view).filter(expr(args.where)).show(args.rows, truncate=False)


def _run_builtin_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on the standard tables and write its result as Parquet."""
    module_name, _, function_name = args.function.rpartition(".")
    job_fn = getattr(
        importlib.import_module(f"keystride.queries.{module_name}"), function_name
    )
    job_fn(spark, args.data).write.parquet(args.out)


def _load_crawler(spark: SparkSession, args: argparse.Namespace) -> Crawler:
    return importlib.import_module(args.app).crawler(CrawlStore(spark, args.store))


def _build_request(
    spark: SparkSession,
    action: str,
    args: argparse.Namespace,
    deadline: datetime | None = None,
) -> DataFrame:
    return requests.request(
        spark, f"{action}_{'threads' if args.threads else 'job'}", args.name, deadline
    )


def _deadline(minutes: str) -> datetime:
    return datetime.now(UTC) + timedelta(minutes=float(minutes))
