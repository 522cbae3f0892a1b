"""Clean, deduplicate and tokenise a text corpus on Spark."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from tallyard.llm import queries
from tallyard.llm.exact_dedup import Deduplicator
from tallyard.llm.tables import SCHEMAS
from tallyard.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.page_main_texts,
        queries.personal_data,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_string_removal,
        queries.benchmark_leaks,
        queries.unigram_token_counts,
        queries.token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def _list(args: Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """Apply one operator to a data folder and save the result as Parquet."""
    JOBS[args.job](build_session(), args.data).write.parquet(args.save)


def _watch(args: Namespace) -> None:
    """Find exact duplicates in incoming files, resuming from the last checkpoint."""
    _build_deduplicator(args).start(args.every, args.files_per_batch).awaitTermination()


def _export(args: Namespace) -> None:
    """Export one full row per distinct text processed so far by the watch command."""
    _build_deduplicator(args).survivors().write.parquet(args.save)


def _build_deduplicator(args: Namespace) -> Deduplicator:
    return Deduplicator(build_session(), args.inbox, args.schema, args.state)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tallyard.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list)
    run = add_command("run", _run)
    watch = add_command("watch", _watch)
    export = add_command("export", _export)
    run.add_argument("job", choices=JOBS)
    run.add_argument("--data", required=True, help="the folder with the text tables")
    for subparser in (watch, export):
        subparser.add_argument(
            "--inbox", required=True, help="the folder in which Parquet files land"
        )
        subparser.add_argument(
            "--state", required=True, help="the folder that remembers their texts"
        )
        subparser.add_argument(
            "--schema", default=SCHEMAS["documents"], help="the files' columns"
        )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    watch.add_argument(
        "--files-per-batch", type=int, help="by default, all that have landed"
    )
    for subparser in (run, export):
        subparser.add_argument(
            "--save", required=True, help="a folder that doesn't exist yet"
        )
    return parser
