"""Command-line interface for the weekly pipeline, ad hoc queries, streaming jobs and lift management."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException, IllegalArgumentException

from ridegain.errors import RideGainError
from ridegain.jobs.lifts import delete_lift_week, import_lifts, record_lift
from ridegain.jobs.weekly_run import STAGE_NAMES, describe_outputs, run_week
from ridegain.plans.catalog import QUERIES
from ridegain.session import build_session
from ridegain.settings import Settings
from ridegain.streaming import entities, ledger, rides, weeks
from ridegain.study import Study

STREAMS = {
    "ride_ingest": rides.ride_ingest,
    "enterprise_matches": rides.enterprise_matches,
    "region_weeks": weeks.region_weeks,
    "incremental_weeks": ledger.incremental_weeks,
    "first_activations": entities.first_activations,
    "program_user_states": entities.program_user_states,
}

# Settings fields of these types are also exposed as CLI flags.
PARSERS = {date: date.fromisoformat, int: int}
CLI_SETTINGS_FIELDS = [field for field in fields(Settings) if field.type in PARSERS]


def _run(study: Study, args: argparse.Namespace) -> None:
    run_week(study, args.stop_after, args.redo_from)
    if args.stop_after in (None, STAGE_NAMES[-1]):
        describe_outputs(study.outputs).show()
        print(f"The report is in {study.outputs.report_csv().folder()}")


def _query(study: Study, args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](study.spark, args.data, study.settings)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def _stream(study: Study, args: argparse.Namespace) -> None:
    STREAMS[args.name](study).start(args.every).awaitTermination()


def _add_lift(study: Study, args: argparse.Namespace) -> None:
    record_lift(study.warehouse, args.week, args.pre_existing, args.new_pp)


def _import_lifts(study: Study, args: argparse.Namespace) -> None:
    import_lifts(study.warehouse, args.file)


def _delete_lift(study: Study, args: argparse.Namespace) -> None:
    delete_lift_week(
        study.warehouse.read("lift_entries"),
        study.outputs,
        args.week_num,
        args.year_num,
    )
    print(f"The lookup is in {study.outputs.lift_lookup().folder()}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridegain", description="Measure the rides that a rewards launch added."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, summary: str, *, needs_output: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of the source tables, or catalog:DATABASE",
        )
        subparser.add_argument(
            "--output", required=needs_output, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, when not run by spark-submit"
        )
        subparser.add_argument(
            "--report-every-week",
            action="store_true",
            help="also weeks without pre-existing rides",
        )
        subparser.add_argument(
            "--fact-table",
            metavar="NAME",
            help="publish the stored fact as this catalog table",
        )
        subparser.add_argument(
            "--report-table",
            metavar="NAME",
            help="publish the stored report as this catalog table",
        )
        for field in CLI_SETTINGS_FIELDS:
            default = (
                datetime.now(timezone.utc).date()
                if field.name == "run_date"
                else field.default
            )
            flag = f"--{field.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=PARSERS[field.type],
                default=default,
                help="default: %(default)s",
            )
        return subparser

    run_parser = add_command(
        "run",
        "run or resume the chain from the raw tables to the weekly report",
        needs_output=True,
    )
    run_parser.add_argument("--stop-after", choices=STAGE_NAMES)
    run_parser.add_argument(
        "--redo-from",
        choices=STAGE_NAMES,
        help="run this stage and the later ones again",
    )
    run_parser.set_defaults(action=_run)

    query_parser = add_command("query", "show or save the result of one query")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    query_parser.add_argument(
        "--rows",
        type=int,
        default=60,
        help="how many rows to show; default: %(default)s",
    )
    query_parser.set_defaults(action=_query)

    stream_parser = add_command(
        "stream", "keep a table current as source files arrive", needs_output=True
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.set_defaults(action=_stream)

    add_lift_parser = add_command(
        "add-lift", "add one week's experiment lifts to the lift_entries table"
    )
    add_lift_parser.add_argument(
        "--week", type=date.fromisoformat, required=True, help="the week's Monday"
    )
    add_lift_parser.add_argument(
        "--pre-existing", type=float, required=True, help="0.05 is a lift of 5%%"
    )
    add_lift_parser.add_argument("--new-pp", type=float, required=True)
    add_lift_parser.set_defaults(action=_add_lift)

    import_lifts_parser = add_command(
        "import-lifts", "add the rows of a CSV to the lift_entries table"
    )
    import_lifts_parser.add_argument(
        "file", help="with a header, and the columns of lift_entries after entry_id"
    )
    import_lifts_parser.set_defaults(action=_import_lifts)

    delete_lift_parser = add_command(
        "delete-lift",
        "leave a week without lifts until it is typed anew",
        needs_output=True,
    )
    delete_lift_parser.add_argument("--week-num", type=int, required=True)
    delete_lift_parser.add_argument("--year-num", type=int, required=True)
    delete_lift_parser.set_defaults(action=_delete_lift)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ridegain").setLevel(logging.INFO)
    try:
        overrides = {
            field.name: getattr(args, field.name)
            for field in fields(Settings)
            if field.name in args
        }
        settings = Settings(output_dir=args.output, **overrides)
        args.action(Study(build_session(args.master), args.data, settings), args)
    except (
        RideGainError,
        ValueError,
        AnalysisException,
        IllegalArgumentException,
    ) as error:
        print(f"ridegain: {error}", file=sys.stderr)
        return 1
    return 0
