"""Command-line interface. Run with ``python -m staycast <command>`` or through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

import staycast
from staycast.models.blocks import FitProgress
from staycast.models.boosting import BoostParams
from staycast.models.fitting import build_parameter_grid
from staycast.plans import (
    annual,
    annual_models,
    baseline,
    blockings,
    bookings,
    current_weeks,
    estimates,
    forecasts,
    geography,
    ingest,
    market,
    model_versions,
    panel,
    properties,
    runs,
    sweeps,
    training,
    weekly_studies,
)
from staycast.session import build_session, apply_default_conf
from staycast.sources.inputs import Inputs, read_export
from staycast.sources.store import Store
from staycast.streaming import bookings as booking_streams
from staycast.streaming import elevation as elevation_stream
from staycast.streaming import scoring as scoring_stream
from staycast.streaming.feeds import Feed, await_all

Report = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (
    bookings,
    blockings,
    panel,
    geography,
    properties,
    market,
    baseline,
    training,
    weekly_studies,
    forecasts,
    annual,
    annual_models,
    runs,
)
_INGEST_JOBS = {
    "bookings": (ingest.ingest_bookings, ingest.BOOKINGS, ()),
    "accommodations": (
        ingest.ingest_accommodations,
        ingest.ACCOMMODATIONS,
        ("keep_order",),
    ),
    "availability": (ingest.ingest_availability, ingest.AVAILABILITY, ("buckets",)),
}
_STUDIES = {
    "open-weeks": (weekly_studies.study_open_weeks, weekly_studies.OPEN_WEEKS_PARAMS),
    "booked-weeks": (
        weekly_studies.study_booked_weeks,
        weekly_studies.BOOKED_WEEKS_PARAMS,
    ),
    "transfer": (weekly_studies.study_transfer, weekly_studies.BOOKED_WEEKS_PARAMS),
}
_CROSS_VALIDATIONS = {
    "open-weeks": (
        weekly_studies.cross_validate_open_weeks,
        weekly_studies.OPEN_WEEKS_PARAMS,
    ),
    "booked-weeks": (
        weekly_studies.cross_validate_booked_weeks,
        weekly_studies.BOOKED_WEEKS_PARAMS,
    ),
}
_MERGED_TABLES = {
    current_weeks.CURRENT_WEEKS: current_weeks.current_weeks,
    booking_streams.WEEKLY_PERFORMANCE: booking_streams.weekly_performance,
    booking_streams.CURRENT_BOOKINGS: booking_streams.current_bookings,
    booking_streams.ALERTS: booking_streams.alert_table,
    elevation_stream.CURRENT_ELEVATIONS: elevation_stream.current_elevations,
}
_MODEL_OPTIONS = {
    "rate": float,
    "trees": int,
    "depth": int,
    "min_leaf_rows": int,
    "row_share": float,
    "feature_share": float,
    "bins": int,
    "patience": int,
    "validation_loss": str,
    "seed": int,
    "block_trees": int,
}


def parse_countries(text: str) -> list[str]:
    """Parse a comma-separated list such as ``FR, DE``, ignoring whitespace and preserving case."""
    return list(dict.fromkeys(filter(None, "".join(text.split()).split(","))))


def discover_reports() -> dict[str, Report]:
    """Return the public functions in the plan modules that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    if args.run is _list_reports:
        _list_reports()
        return
    args.spark = apply_default_conf(spark) if spark else build_session()
    result = args.run(args)
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=40)
    elif result is not None:
        print(result)


def _list_reports() -> None:
    """List the available reports and their descriptions."""
    for name, function in discover_reports().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _report(args: argparse.Namespace) -> DataFrame:
    """Run a report; with --store, save the result as a table named after the report."""
    report = discover_reports()[args.name]
    report_df = report(args.spark, args.data, **_resolve_model_kwargs(args, report))
    return _open_store(args).write(args.name, report_df) if args.store else report_df


def _ingest(args: argparse.Namespace) -> DataFrame:
    """Ingest an export into a typed table, quarantining malformed CSV records."""
    store = _open_store(args)
    if args.export == "elevation-grid":
        return ingest.store_elevation_grid(
            read_export(args.spark, args.source, ingest.ELEVATION_GRID), store
        )
    job, table, option_names = _INGEST_JOBS[args.export]
    typed_df = job(
        args.source,
        store,
        args.line_breaks,
        **{name: getattr(args, name) for name in option_names},
    )
    for reason, count in sorted(
        store.read(ingest.rejects_of(table)).groupBy("reason").count().collect()
    ):
        print(
            f"{count} records with {reason} are in {store.path(ingest.rejects_of(table))}"
        )
    return typed_df


def _heights(args: argparse.Namespace) -> DataFrame:
    """Look up property elevations in the elevation grid; if the grid was ingested, read only the required tiles."""
    store = _open_store(args)
    elevations_df = geography.look_up_elevations(
        _inputs(args).ingested_into(store), args.countries
    )
    return store.write(geography.GRID_ELEVATIONS, elevations_df)


def _enrich(args: argparse.Namespace) -> DataFrame:
    """Build the property table with elevation and coast features."""
    return geography.enrich_properties(
        _inputs(args, Inputs.ingested_into), _open_store(args), args.resume
    )


def _panel(args: argparse.Namespace) -> DataFrame | str:
    """Build the nights table and the weekly panel per country."""
    if args.resume:
        built_countries = panel.build_missing_panels(
            _inputs(args), _open_store(args), args.countries
        )
        return f"built: {', '.join(sorted(built_countries)) or 'nothing'}"
    return (
        panel.build_panel(_inputs(args), _open_store(args), args.countries)
        .groupBy("country")
        .count()
    )


def _train(args: argparse.Namespace) -> DataFrame:
    """Train and save weekly models per country over a hyperparameter grid, and log their error metrics."""
    overrides = {
        name: values for name in _MODEL_OPTIONS if (values := getattr(args, name))
    }
    grid = build_parameter_grid(BoostParams(), **{**training.GRID_CHOICES, **overrides})
    return training.train_countries(
        _inputs(args), _open_store(args), args.countries, grid, resume=args.resume
    )


def _score(args: argparse.Namespace) -> DataFrame:
    """Score the saved test set with a saved model and write the reports."""
    store = _open_store(args)
    training.score_test_rows(
        store, args.target, _params(args, training.DEFAULT_PARAMS), args.countries
    )
    return training.scoring_reports(store, args.target).read_countries(
        training.TEST_ERRORS, args.countries
    )


def _versions(args: argparse.Namespace) -> str:
    """List the versions of a saved weekly model, current version last; with --restore, restore a version first."""
    registry = sweeps.model_registry(_open_store(args))
    model_key = args.country, args.target, _params(args, training.DEFAULT_PARAMS)
    if args.restore:
        registry.restore(*model_key, args.restore)
    return "\n".join(registry.history(*model_key).versions())


def _drift(args: argparse.Namespace) -> DataFrame:
    """Compare saved weekly models with their previous versions; with --roll-back, roll back those that got worse."""
    model_args = _open_store(args), args.target, _params(args, training.DEFAULT_PARAMS)
    drift_df = model_versions.compare_versions(*model_args, args.countries)
    if args.roll_back:
        print(
            f"restored: {', '.join(model_versions.roll_back(*model_args, drift_df)) or 'nothing'}"
        )
    return drift_df


def _progress(args: argparse.Namespace) -> DataFrame:
    """Show the progress of long-running model fits in a job's directory, including those still running."""
    return (
        FitProgress.within(_open_store(args))
        .fits()
        .orderBy("seconds_left", "stored_at", ascending=False)
    )


def _train_scenarios(args: argparse.Namespace) -> str:
    """Train and save the models used to forecast new properties."""
    inputs = _inputs(args)
    weeks_df = weekly_studies.build_all_open_weeks(
        inputs, panel.build_model_properties(inputs, geography.with_geography)
    )
    trained = forecasts.store_scenario_models(
        weeks_df, _open_store(args), _params(args, forecasts.SCENARIO_PARAMS)
    )
    return f"trained: {', '.join(trained) or 'nothing'}"


def _forecast(args: argparse.Namespace) -> DataFrame:
    """Forecast a year of full availability for a table of properties, using the models from train-scenarios."""
    new_properties_df = read_export(args.spark, args.properties, "accommodations")
    inputs = _inputs(args, Inputs.ingested_into)
    params = _params(args, forecasts.SCENARIO_PARAMS)
    return forecasts.forecast_properties(
        new_properties_df, inputs, _open_store(args), params
    )


def _what_if(args: argparse.Namespace) -> DataFrame:
    """Forecast hypothetical properties with all features supplied, using the models from train-scenarios."""
    scenarios_df = forecasts.read_imagined(args.spark, args.properties)
    return forecasts.forecast_imagined(
        scenarios_df, _open_store(args), _params(args, forecasts.SCENARIO_PARAMS)
    )


def _estimate(args: argparse.Namespace) -> DataFrame:
    """Run the end-to-end pipeline from CSV exports to estimated revenue per property."""
    return estimates.run_chain(
        Inputs(args.spark, args.data),
        _open_store(args),
        args.countries,
        args.start,
        weekly_params=_params(args, weekly_studies.OPEN_WEEKS_PARAMS["revenue"]),
        annual_params=_params(args, annual_models.HOLDOUT_PARAMS),
    )


def _study(args: argparse.Namespace) -> DataFrame:
    """Run a study of weekly models."""
    inputs = _inputs(args)
    store = _open_store(args).child(f"studies/{args.kind}/{args.country or 'all'}")
    if args.kind == "classifier":
        weekly_studies.run_booking_classifier_study(
            inputs, store, _params(args, weekly_studies.CLASSIFIER_PARAMS)
        )
        return store.read("reports/accuracy")
    job, defaults = _STUDIES[args.kind]
    job(inputs, store, _get_country(args), _resolve_params_per_target(args, defaults))
    return store.read("reports/errors")


def _tune(args: argparse.Namespace) -> DataFrame:
    """Cross-validate a weekly study per boosting iteration, or tune the annual model. A rerun resumes the job."""
    if args.kind == "classifier":
        store = _open_store(args).child("tuning/classifier")
        params = _params(args, weekly_studies.CLASSIFIER_PARAMS)
        weekly_studies.cross_validate_booking_classifier(_inputs(args), store, params)
        return store.read(weekly_studies.BEST_ACCURACY)
    inputs = _inputs(args)
    country = _get_country(args)
    progress = FitProgress.within(_open_store(args), min_blocks=1)
    if args.kind == "annual":
        base_params = _params(args, annual_models.SEARCH_PARAMS)
        results_df = annual_models.search_parameters(
            inputs, country, base_params, progress=progress
        )
    else:
        job, defaults = _CROSS_VALIDATIONS[args.kind]
        results_df = job(
            inputs, country, _resolve_params_per_target(args, defaults), progress
        )
    return _open_store(args).write(f"tuning/{args.kind}/{country}", results_df)


def _annual(args: argparse.Namespace) -> DataFrame:
    """Train and evaluate an annual revenue model."""
    inputs = _inputs(args)
    store = _open_store(args).child(f"annual/{args.kind}/{args.country or 'all'}")
    if args.kind == "holdout":
        annual_models.boost_with_holdout(
            inputs,
            store,
            _get_country(args),
            _params(args, annual_models.HOLDOUT_PARAMS),
        )
        return store.read("reports/hit_rates")
    if args.kind == "boosted":
        annual_models.boost_out_of_fold(
            inputs,
            store,
            _get_country(args),
            _params(args, annual_models.OUT_OF_FOLD_PARAMS),
        )
    else:
        annual_models.regress_out_of_fold(inputs, store)
    return store.read("reports/errors")


def _deliver(args: argparse.Namespace) -> str:
    """Merge a directory of late-arriving bookings and availability corrections into the current weekly table."""
    return (
        "merged"
        if current_weeks.merge_delivery(_inputs(args), _open_store(args), args.name)
        else "merged before"
    )


def _compact(args: argparse.Namespace) -> str:
    """Compact an incrementally updated table into a single layer, and list the superseded directories."""
    table = _MERGED_TABLES[args.table](_open_store(args))
    table.compact()
    return "\n".join(table.superseded_folders())


def _log_runs(args: argparse.Namespace) -> DataFrame:
    """Append new training runs to the run log."""
    return (
        runs.append_new_runs(_inputs(args), _open_store(args))
        .groupBy("batch_no")
        .count()
    )


def _stream(args: argparse.Namespace) -> None:
    """Incrementally update a table by streaming Parquet files from a directory."""
    source = Feed(args.feed, args.files_per_batch, args.interval)
    store = _open_store(args)
    match args.kind:
        case "nights":
            await_all(*booking_streams.start_nights_streams(source, store))
        case "bookings":
            await_all(booking_streams.start_current_bookings_stream(source, store))
        case "elevations":
            await_all(elevation_stream.start_current_elevations_stream(source, store))
        case "weeks":
            await_all(
                booking_streams.start_weekly_performance_stream(
                    source, _inputs(args)["week_calendar"], store
                )
            )
        case "alerts":
            calendar, availability = (
                _inputs(args)[name] for name in ("week_calendar", "weekly_availability")
            )
            await_all(
                booking_streams.start_closed_week_alerts_stream(
                    source, calendar, availability, store
                )
            )
        case "forecasts":
            properties_df = panel.build_model_properties(
                _inputs(args), geography.with_elevation
            )
            params = _params(args, training.DEFAULT_PARAMS)
            await_all(
                scoring_stream.start_forecasts_stream(
                    source, properties_df, store, params, args.countries
                )
            )


def _inputs(
    args: argparse.Namespace,
    from_store: Callable[[Inputs, Store], Inputs] = geography.from_stored_stages,
) -> Inputs:
    if not args.data:
        raise SystemExit("this command needs --data")
    inputs = Inputs(args.spark, args.data)
    return from_store(inputs, _open_store(args)) if args.from_store else inputs


def _open_store(args: argparse.Namespace) -> Store:
    return Store(args.spark, args.store, args.format)


def _get_country(args: argparse.Namespace) -> str:
    if not args.country:
        raise SystemExit(f"{args.kind} needs --country")
    return args.country


def _params(args: argparse.Namespace, defaults: BoostParams) -> BoostParams:
    return replace(
        defaults,
        **{
            name: value
            for name in _MODEL_OPTIONS
            if (value := getattr(args, name)) is not None
        },
    )


def _resolve_params_per_target(
    args: argparse.Namespace, defaults: Mapping[str, BoostParams]
) -> dict[str, BoostParams]:
    return {target: _params(args, params) for target, params in defaults.items()}


def _resolve_model_kwargs(args: argparse.Namespace, report: Report) -> dict:
    """Apply CLI overrides to the report's default hyperparameters: a single set, one set per target or a grid."""
    kwargs = {}
    for name, parameter in inspect.signature(report).parameters.items():
        match parameter.default:
            case BoostParams():
                kwargs[name] = _params(args, parameter.default)
            case {"revenue": BoostParams()}:
                kwargs[name] = _resolve_params_per_target(args, parameter.default)
            case [BoostParams(), *_]:
                kwargs[name] = [_params(args, params) for params in parameter.default]
    if not kwargs and any(getattr(args, name) is not None for name in _MODEL_OPTIONS):
        raise SystemExit(
            f"{args.name} trains no boosted model and takes no model options"
        )
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staycast", description=staycast.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **dir_options: bool
    ) -> argparse.ArgumentParser:
        """Add a subcommand. ``dir_options`` maps each option it accepts (data, store) to whether it is required."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, format="parquet", show=20, from_store=False)
        help_texts = {
            "data": "folder of the input tables",
            "store": "folder of the output tables",
        }
        for option, required in dir_options.items():
            subparser.add_argument(
                f"--{option}", required=required, help=help_texts[option]
            )
        if len(dir_options) == 2 and handler not in (
            _report,
            _deliver,
            _estimate,
            _forecast,
            _heights,
        ):
            subparser.add_argument(
                "--from-store",
                action="store_true",
                help="prefer what ingest and enrich stored",
            )
        if dir_options and handler not in (_stream, _deliver, _compact, _versions):
            subparser.add_argument(
                "--format",
                choices=("parquet", "csv"),
                help="of the output tables; default parquet",
            )
            subparser.add_argument(
                "--show", type=int, help="rows of the result to print; default 20"
            )
        return subparser

    def add_countries_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--countries", type=parse_countries, help="comma-separated; default all"
        )

    def add_model_options(
        subparser: argparse.ArgumentParser, nargs: str | None = None
    ) -> None:
        for name, arg_type in _MODEL_OPTIONS.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, nargs=nargs
            )

    add_command("reports", _list_reports)

    subparser = add_command("report", _report, data=True, store=False)
    subparser.add_argument(
        "name",
        choices=discover_reports(),
        metavar="name",
        help="one of those listed by `reports`",
    )
    add_model_options(subparser)

    subparser = add_command("ingest", _ingest, store=True)
    subparser.add_argument("export", choices=(*_INGEST_JOBS, "elevation-grid"))
    subparser.add_argument(
        "source", help="a CSV file, folder or glob; the grid may also be Parquet"
    )
    subparser.add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether values hold any; found out by default",
    )
    subparser.add_argument(
        "--keep-order",
        action="store_true",
        help="keep the saved index of the property file",
    )
    subparser.add_argument(
        "--buckets",
        type=int,
        default=0,
        help="store availability in so many buckets of weeks",
    )

    add_countries_option(add_command("heights", _heights, data=True, store=True))

    subparser = add_command("enrich", _enrich, data=True, store=True)
    subparser.add_argument(
        "--resume", action="store_true", help="start from the stages that are stored"
    )

    subparser = add_command("panel", _panel, data=True, store=True)
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="build only the countries that are not stored",
    )
    add_countries_option(subparser)

    subparser = add_command("train", _train, data=True, store=True)
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="fit only the models that are missing or outdated",
    )
    add_countries_option(subparser)
    add_model_options(subparser, nargs="+")

    add_model_options(
        add_command("train-scenarios", _train_scenarios, data=True, store=True)
    )

    subparser = add_command("forecast", _forecast, data=True, store=True)
    subparser.add_argument(
        "properties", help="a table like accommodations, as Parquet, .csv or .tsv"
    )
    add_model_options(subparser)

    subparser = add_command("what-if", _what_if, store=True)
    subparser.add_argument(
        "properties",
        help="scenario, country and the models' features, as Parquet or .csv",
    )
    add_model_options(subparser)

    subparser = add_command("versions", _versions, store=True)
    subparser.add_argument("country")
    subparser.add_argument("target", choices=panel.TARGETS)
    subparser.add_argument(
        "--restore", metavar="VERSION", help="make this earlier version the current one"
    )
    add_model_options(subparser)

    subparser = add_command("drift", _drift, store=True)
    subparser.add_argument("target", choices=panel.TARGETS)
    subparser.add_argument(
        "--roll-back",
        action="store_true",
        help="restore the previous version of worse models",
    )
    add_countries_option(subparser)
    add_model_options(subparser)

    add_command("progress", _progress, store=True)

    subparser = add_command("estimate", _estimate, data=True, store=True)
    subparser.add_argument(
        "--start",
        choices=estimates.STAGES,
        default=estimates.STAGES[0],
        help="the first stage",
    )
    add_countries_option(subparser)
    add_model_options(subparser)

    subparser = add_command("score", _score, store=True)
    subparser.add_argument("target", choices=panel.TARGETS)
    add_countries_option(subparser)
    add_model_options(subparser)

    for name, handler, kinds in (
        ("study", _study, (*_STUDIES, "classifier")),
        ("tune", _tune, (*_CROSS_VALIDATIONS, "classifier", "annual")),
        ("annual", _annual, ("boosted", "linear", "holdout")),
    ):
        subparser = add_command(name, handler, data=True, store=True)
        subparser.add_argument("kind", choices=kinds)
        subparser.add_argument("--country")
        add_model_options(subparser)

    subparser = add_command("deliver", _deliver, data=True, store=True)
    subparser.add_argument(
        "name", help="identifies the delivery, so that it is merged only once"
    )

    add_command("compact", _compact, store=True).add_argument(
        "table", choices=_MERGED_TABLES
    )

    add_command("log-runs", _log_runs, data=True, store=True)

    subparser = add_command("stream", _stream, data=False, store=True)
    subparser.add_argument(
        "kind",
        choices=("nights", "weeks", "bookings", "alerts", "elevations", "forecasts"),
    )
    subparser.add_argument("feed", help="the folder in which files arrive")
    subparser.add_argument(
        "--interval",
        help="such as '5 minutes'; by default the stream ends once it has caught up",
    )
    subparser.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    add_countries_option(subparser)
    add_model_options(subparser)
    return parser
