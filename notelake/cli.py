"""Run the notelake jobs. Every command is safe to rerun, including after an interruption."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from notelake import schemas, tables
from notelake.operators.model_calls import create_baseline_model
from notelake.plans import (
    bronze,
    cycle,
    dashboard,
    enrich,
    ingest,
    nutrients,
    refresh,
    warehouse,
)
from notelake.session import build_session
from notelake.sources.inputs import Inputs
from notelake.sources.lake import Lake
from notelake.streaming import foods, health, intake, notes
from notelake.streaming.runner import MAX_FILES_PER_BATCH, read_landing

log = logging.getLogger("notelake")

Arguments = argparse.Namespace

MODELS_BY_NAME = {str(spec): spec for spec in warehouse.MODELS}
# Stream name -> (job function, landing directory schema, static lookup tables).
STREAMS = {
    "ingest_notes": (notes.stream_ingest_notes, schemas.NOTES, []),
    "late_notes": (notes.stream_late_notes, schemas.NOTES, []),
    "daily_intake": (intake.stream_daily_intake, schemas.MEALS, ["d_alimento"]),
    "health_days": (health.stream_health_days, schemas.LABELS, ["perfis"]),
    "new_foods": (foods.stream_new_foods, schemas.ITEMS, []),
    "unit_conflicts": (foods.stream_unit_conflicts, schemas.ITEMS, []),
    "apply_estimates": (foods.stream_apply_estimates, schemas.REPLIES, []),
}
QUERY_MODULES = (
    "extraction",
    "enrichment",
    "models",
    "nutrients",
    "dashboards",
    "quality",
    "predictions",
    "streams",
)


def get_query_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `notelake.queries`, keyed by name."""
    modules = (
        pkgutil.resolve_name(f"notelake.queries.{name}") for name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, args.catalog_prefix)


def _get_inputs(spark: SparkSession, args: Arguments) -> Inputs:
    return Inputs(spark, args.inputs or args.lake)


def _make_bronze_reader(spark: SparkSession, args: Arguments) -> warehouse.BronzeReader:
    source = Inputs(spark, args.bronze or args.lake)
    return lambda spec: source.read_checked(spec.name)


def run_cycle(spark: SparkSession, args: Arguments) -> None:
    """Run all batch jobs in order, from note ingestion to the health fact table."""
    cycle.run_cycle(
        _lake(spark, args), _get_inputs(spark, args), args.notes, args.owner
    )


def run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh all layers with new, edited and late-arriving notes."""
    lake = _lake(spark, args)
    inputs = _get_inputs(spark, args)
    versions = ingest.read_notes(lake, inputs, args.notes, args.owner)
    refresh.refresh_changed_days(lake, versions, inputs)


def run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest notes into the four bronze tables and the quarantine table."""
    lake = _lake(spark, args)
    versions = ingest.read_notes(lake, _get_inputs(spark, args), args.notes, args.owner)
    (ingest.merge_notes if args.changed else ingest.ingest_notes)(lake, versions)


def run_enrich(spark: SparkSession, args: Arguments) -> None:
    """Transform meal lines into items and labels into daily health records."""
    lake = _lake(spark, args)
    read_bronze = _make_bronze_reader(spark, args)
    meals = read_bronze(tables.MEALS) if args.only != "health" else None
    labels = read_bronze(tables.LABELS) if args.only != "meals" else None
    profiles = Inputs(spark, args.inputs or args.bronze or args.lake).read_optional(
        "perfis"
    )
    if meals is not None:
        enrich.store_items(lake, meals)
    if labels is not None:
        enrich.store_health_days(lake, labels, profiles, args.labels)


def run_register(spark: SparkSession, args: Arguments) -> None:
    """Register the bronze tables in the catalog and show a summary of their contents."""
    bronze.register_bronze(_lake(spark, args)).show(1000, truncate=False)


def run_build(spark: SparkSession, args: Arguments) -> None:
    """Build the silver and gold models."""
    lake = _lake(spark, args)
    models = [MODELS_BY_NAME[name] for name in args.select or MODELS_BY_NAME]
    if args.inputs:
        cycle.bootstrap_tables(lake, _get_inputs(spark, args))
    warehouse.build_warehouse(lake, models, _make_bronze_reader(spark, args))
    warehouse.summarize_models(lake, models).show(truncate=False)


def run_check(spark: SparkSession, args: Arguments) -> int:
    """Run data quality checks on the food dimension; exit with status 1 if any fail."""
    lake = _lake(spark, args)
    return int(any(warehouse.check_foods(lake, lake.read(tables.FOODS)).values()))


def run_estimate(spark: SparkSession, args: Arguments) -> None:
    """Request nutrient estimates for pending foods and store the model's responses."""
    lake = _lake(spark, args)
    nutrients.request_estimates(
        lake,
        lake.read(tables.FOODS),
        create_baseline_model() if args.offline else pkgutil.resolve_name(args.model),
        args.model or "similares",
        parallel_calls=args.parallel_calls,
    )


def run_fill(spark: SparkSession, args: Arguments) -> None:
    """Populate the food dimension from model responses and reviews."""
    lake = _lake(spark, args)
    inputs = _get_inputs(spark, args)
    replies = nutrients.with_stored_replies(
        lake, inputs.read_optional("respostas_estimativa")
    )
    nutrients.fill_foods(lake, replies, inputs.read_optional("revisoes_alimento"))


def run_restate(spark: SparkSession, args: Arguments) -> None:
    """Restate both fact tables after a change to the food dimension."""
    warehouse.restate_facts(_lake(spark, args), _make_bronze_reader(spark, args))


def run_replay(spark: SparkSession, args: Arguments) -> None:
    """Replay dead-lettered unit conflicts into both fact tables, converted to each food's unit."""
    warehouse.replay_dead_letters(_lake(spark, args), _make_bronze_reader(spark, args))


def run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the diet dashboard's tables from the gold layer."""
    dashboard.publish_diet_dashboard(_lake(spark, args), args.days)


def run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact tables appended to by merges and streams, dropping superseded rows."""
    for spec in _lake(spark, args).compact(tables.KEYED_TABLES):
        log.info("compacted %s", spec)


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Update tables by streaming Parquet files from a landing directory."""
    job, schema, static_tables = STREAMS[args.name]
    stream_df = read_landing(spark, args.landing, schema, args.files_per_batch)
    lake = _lake(spark, args)
    inputs = _get_inputs(spark, args)
    static_dfs = [
        inputs.read_optional(n) if n == "perfis" else inputs.read_checked(n)
        for n in static_tables
    ]
    job(lake, stream_df, *static_dfs, interval=args.interval).awaitTermination()


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against a directory of tables or a lake."""
    result = get_query_functions()[args.name](spark, args.inputs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    lake_parser, inputs_parser, notes_parser, bronze_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake_parser.add_argument(
        "--lake", required=True, help="the folder of the stored tables"
    )
    lake_parser.add_argument(
        "--catalog-prefix", default="", help="goes before the database names"
    )
    inputs_parser.add_argument(
        "--inputs", help="a folder of delivered tables (default: the lake)"
    )
    notes_parser.add_argument(
        "--notes", help="Markdown folders to read instead of the notas table"
    )
    notes_parser.add_argument(
        "--owner", type=int, help="--notes is the folder of this one owner"
    )
    bronze_parser.add_argument(
        "--bronze", help="where the bronze tables are (default: the lake)"
    )

    parser = argparse.ArgumentParser(prog="notelake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.removeprefix("run_")
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(run_cycle, lake_parser, inputs_parser, notes_parser)
    add_command(run_refresh, lake_parser, inputs_parser, notes_parser)

    command = add_command(run_ingest, lake_parser, inputs_parser, notes_parser)
    command.add_argument(
        "--changed", action="store_true", help="merge into the stored tables"
    )

    command = add_command(run_enrich, lake_parser, inputs_parser, bronze_parser)
    command.add_argument("--only", choices=["meals", "health"])
    command.add_argument(
        "--labels", nargs="*", help="the other labels to keep (default: all)"
    )

    add_command(run_register, lake_parser)

    command = add_command(run_build, lake_parser, inputs_parser, bronze_parser)
    command.add_argument(
        "--select", nargs="+", choices=MODELS_BY_NAME, help="the models (default: all)"
    )

    add_command(run_check, lake_parser)

    command = add_command(run_estimate, lake_parser)
    model_group = command.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help="module:function from prompt to reply")
    model_group.add_argument(
        "--offline", action="store_true", help="store averages of similar foods"
    )
    command.add_argument("--parallel-calls", type=int, help="default: one per core")

    add_command(run_fill, lake_parser, inputs_parser)
    add_command(run_restate, lake_parser, bronze_parser)
    add_command(run_replay, lake_parser, bronze_parser)
    add_command(run_compact, lake_parser)

    command = add_command(run_dashboard, lake_parser)
    command.add_argument(
        "--days", nargs="*", type=int, default=[], help="yyyyMMdd days to itemise"
    )

    command = add_command(run_stream, lake_parser, inputs_parser)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    command.add_argument("--files-per-batch", type=int, default=MAX_FILES_PER_BATCH)
    command.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )

    command = add_command(run_query)
    command.add_argument(
        "name",
        choices=sorted(get_query_functions()),
        metavar="NAME",
        help="%(choices)s",
    )
    command.add_argument(
        "--inputs", required=True, help="a folder of tables, or a lake"
    )
    command.add_argument(
        "--output", help="a new Parquet folder (default: show the first rows)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        return args.run(spark, args) or 0
    except FileNotFoundError as exc:
        log.error("%s", exc)
        return 2
