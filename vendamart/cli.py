"""Command-line interface: `python -m vendamart <command> <warehouse> ...`."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from vendamart.functions.times import utc_now
from vendamart.model.logs import PROCESS_LOG, QUALITY_LOG
from vendamart.model.raw import BUSINESS_TABLES, SOURCES
from vendamart.model.star import FACT_SALES_ITEMS
from vendamart.model.summaries import SALES_TOTALS, SUMMARIES
from vendamart.plans.address_history import read_address_history, merge_addresses
from vendamart.plans.analyses import ANALYSES, run_analyses
from vendamart.plans.backfill import backfill
from vendamart.plans.deliveries import open_delivery
from vendamart.plans.enrichment import enrich_layer
from vendamart.plans.full_load import run_full_load
from vendamart.plans.nightly_load import NIGHTLY_LOAD_SCHEMA, run_nightly_load
from vendamart.plans.promotion import mark_late_child_rows
from vendamart.plans.star_refresh import refresh_star
from vendamart.plans.validated_load import summarize_load, run_validated_load
from vendamart.plans.wait_list import WAIT_LIST
from vendamart.quality.constraints import check_constraints, verify_star
from vendamart.quality.key_audit import audit_natural_keys
from vendamart.quality.layers import geography_coverage, geography_reconciliation
from vendamart.quality.log_reports import (
    dq_log_by_check,
    dq_log_overview,
    dq_top_tables,
)
from vendamart.quality.metrics import log_quality_metrics
from vendamart.quality.report import dq_report
from vendamart.reconcile.quarantine import QUARANTINE, get_rejected_rows
from vendamart.reports.suite import REPORTS, run_reports
from vendamart.runtime import build_session, map_concurrently
from vendamart.sources.parquet_exports import find_extra_tables
from vendamart.sql_views import register_views
from vendamart.star.store import replace_fact
from vendamart.star.summaries import refresh_materialized
from vendamart.star.views import StoredStar
from vendamart.storage.catalog import read_catalog
from vendamart.storage.export import (
    EXPORTED_TABLES,
    compute_control_totals,
    export_tables,
)
from vendamart.storage.warehouse import LAYER_TABLES, Warehouse
from vendamart.streaming import loads, quality_monitor, totals
from vendamart.streaming.feeds import Feed, monitor_query
from vendamart.streaming.payment_match import stream_payment_matches
from vendamart.tables import Tables, records_to_dataframe

MAX_DISPLAY_ROWS = 40

STREAMS = {
    "orders": loads.stream_orders,
    "sales": loads.stream_sales,
    "daily-orders": totals.stream_daily_orders,
    "category-totals": totals.stream_category_totals,
    "order-quality": quality_monitor.stream_order_quality,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and preview each result table, or write it to Parquet if `--output` is set."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vendamart").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in options.conf))
    warehouse = Warehouse(spark, options.warehouse)
    if options.needs_data and not warehouse.exists():
        parser.error(f"nothing has been loaded into {warehouse.root}")
    for title, df in options.run(warehouse, options).items():
        if options.output:
            output_dir = (
                f"{options.output}/{title.lower().replace(',', '').replace(' ', '_')}"
            )
            df.write.parquet(output_dir)
            print(f"{title}: {output_dir}")
        else:
            print(title)
            df.show(MAX_DISPLAY_ROWS, truncate=False)


def _full_load(warehouse: Warehouse, options: Namespace) -> Tables:
    """Rebuild the warehouse from the nine CSV sources, without validation."""
    counts = run_full_load(
        warehouse.spark, options.sources, warehouse.root, options.line_breaks
    )
    return {"Rows stored": counts}


def _load(warehouse: Warehouse, options: Namespace) -> Tables:
    """Validate a delivery, add it to the reconciled layer and promote its valid rows."""
    run_validated_load(warehouse, _read_delivery(warehouse, options)).raise_on_failure()
    return {"Stored, valid and loaded": summarize_load(warehouse)}


def _nightly(warehouse: Warehouse, options: Namespace) -> Tables:
    """Incrementally load a delivery and update the sales summaries, reading only affected data."""
    result = run_nightly_load(warehouse, _read_delivery(warehouse, options))
    return {
        "Night": records_to_dataframe(
            warehouse.spark, [result._asdict()], NIGHTLY_LOAD_SCHEMA
        )
    }


def _inspect(warehouse: Warehouse, options: Namespace) -> Tables:
    """Count constraint violations in a complete delivery and quarantine rejected rows."""
    sources = _read_delivery(warehouse, options)
    if missing := [name for name in BUSINESS_TABLES if name not in sources]:
        raise FileNotFoundError(f"{options.sources} lacks the sources {missing}")
    rejected_rows = warehouse.full_refresh(QUARANTINE, get_rejected_rows(sources))
    return {
        "Constraint violations": check_constraints(sources),
        "Quarantined rows": rejected_rows.groupBy("table_name", "reason").count(),
    }


def _backfill(warehouse: Warehouse, options: Namespace) -> Tables:
    """Ingest late-arriving rows and repair the fact rows of the affected orders."""
    return {
        "Fact before and after": backfill(warehouse, _read_delivery(warehouse, options))
    }


def _addresses(warehouse: Warehouse, options: Namespace) -> Tables:
    """Merge a delivery's customers into the effective-dated address history."""
    merge_addresses(warehouse, _read_delivery(warehouse, options)["customers"])
    return {"Address history": read_address_history(warehouse)}


def _refresh(warehouse: Warehouse, options: Namespace) -> Tables:
    """Rebuild the star schema and item-grain fact from the reconciled layer, then verify keys."""
    refresh_star(warehouse)
    replace_fact(warehouse, warehouse.reconciled(), FACT_SALES_ITEMS)
    return _audit(warehouse, options)


def _audit(warehouse: Warehouse, _options: Namespace) -> Tables:
    """Check the star schema's surrogate, foreign and natural keys, and store the results."""
    return {
        "Star": verify_star(warehouse.star()),
        "Natural keys": audit_natural_keys(warehouse),
    }


def _catalog(warehouse: Warehouse, _options: Namespace) -> Tables:
    """List the stored tables with their columns, types, keys, defaults and comments."""
    return {"Catalog": read_catalog(warehouse)}


def _export(warehouse: Warehouse, options: Namespace) -> Tables:
    """Export the current rows of the named tables, or of both layers, as plain Parquet."""
    table_names = options.names or EXPORTED_TABLES
    export_tables(warehouse, options.target, table_names)
    return {
        "Exported": compute_control_totals(warehouse.spark, options.target, table_names)
    }


def _enrich(warehouse: Warehouse, options: Namespace) -> Tables:
    """Populate the reconciled columns that depend on the full history, such as seller metrics."""
    return {
        "Filled columns": enrich_layer(warehouse, **_read_extras(warehouse, options))
    }


def _compact(warehouse: Warehouse, _options: Namespace) -> Tables:
    """Mark late-arriving child rows, compact tables and print the folders no longer in use."""
    mark_late_child_rows(warehouse)
    for spec in (*LAYER_TABLES, SALES_TOTALS, WAIT_LIST, QUALITY_LOG, PROCESS_LOG):
        table = warehouse.table(spec)
        table.compact()
        for folder in table.retired_folders():
            print(folder)
    return {}


def _summaries(warehouse: Warehouse, _options: Namespace) -> Tables:
    """Refresh the geographic, category and audit summary tables."""
    return map_concurrently(
        warehouse.spark, lambda name: refresh_materialized(warehouse, name), SUMMARIES
    )


def _quality(warehouse: Warehouse, _options: Namespace) -> Tables:
    """Rerun the data quality checks, overwrite the quality log and report on both layers."""
    layer = warehouse.reconciled()
    star = StoredStar(warehouse.star())
    quality_log = log_quality_metrics(warehouse, layer)
    today = utc_now().date()
    return {
        "Report": dq_report(layer),
        "Quality log": quality_log,
        "Scores": dq_log_overview(quality_log, today),
        "Scores by check": dq_log_by_check(quality_log, today),
        "Best tables": dq_top_tables(quality_log),
        "Zip prefixes": geography_reconciliation(
            layer["geolocation"], star.dimension("geography")
        ),
        "Geography coverage": geography_coverage(star),
    }


def _reports(warehouse: Warehouse, options: Namespace) -> Tables:
    """Run and save the named reports, or all reports by default."""
    return run_reports(warehouse, options.names or REPORTS)


def _analyze(warehouse: Warehouse, options: Namespace) -> Tables:
    """Run and save the named analyses and models."""
    return run_analyses(warehouse, options.names, **_read_extras(warehouse, options))


def _sql(warehouse: Warehouse, options: Namespace) -> Tables:
    """Run a Spark SQL statement over the stored tables."""
    register_views(warehouse)
    return {"Result": warehouse.spark.sql(options.statement)}


def _follow(warehouse: Warehouse, options: Namespace) -> Tables:
    """Run a streaming job on a folder of incoming files."""
    monitor_query(
        warehouse, STREAMS[options.job](warehouse, _build_feed(options.folder, options))
    )
    return {}


def _match_payments(warehouse: Warehouse, options: Namespace) -> Tables:
    """Match orders and payments streamed from two folders."""
    orders = _build_feed(options.orders, options)
    payments = _build_feed(options.payments, options)
    join_params = (options.within_days, options.disorder, options.splits)
    monitor_query(
        warehouse, stream_payment_matches(warehouse, orders, payments, *join_params)
    )
    return {}


def _build_feed(folder: str, options: Namespace) -> Feed:
    return Feed(folder, options.files_per_batch, options.every)


def _read_delivery(warehouse: Warehouse, options: Namespace) -> Tables:
    return open_delivery(warehouse, options.sources, options.line_breaks)


def _read_extras(warehouse: Warehouse, options: Namespace) -> Tables:
    return find_extra_tables(warehouse.spark, options.extras) if options.extras else {}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vendamart")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, needs_data=needs_data)
        subparser.add_argument("warehouse", help="root folder of the stored tables")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole results, as Parquet"
        )
        return subparser

    for ingest_parser in (
        add_command("full-load", _full_load, needs_data=False),
        add_command("load", _load, needs_data=False),
        add_command("nightly", _nightly, needs_data=False),
        add_command("inspect", _inspect, needs_data=False),
        add_command("backfill", _backfill),
        add_command("addresses", _addresses, needs_data=False),
    ):
        ingest_parser.add_argument("sources", help="folder of exports")
        ingest_parser.add_argument(
            "--line-breaks",
            nargs="*",
            choices=SOURCES,
            default=list(SOURCES),
            help="the CSV sources whose fields may hold line breaks; the others are read faster",
        )
    add_command("refresh", _refresh)
    add_command("audit", _audit)
    add_command("catalog", _catalog, needs_data=False)
    export_parser = add_command("export", _export)
    export_parser.add_argument("target", help="folder that gets one folder per table")
    export_parser.add_argument("names", nargs="*", choices=EXPORTED_TABLES)
    add_command("compact", _compact)
    add_command("summaries", _summaries)
    add_command("quality", _quality)
    add_command("reports", _reports).add_argument("names", nargs="*", choices=REPORTS)
    analyze_parser = add_command("analyze", _analyze)
    analyze_parser.add_argument("names", nargs="+", choices=ANALYSES)
    for job_parser in (analyze_parser, add_command("enrich", _enrich)):
        job_parser.add_argument(
            "--extras", help="folder of costs, commission rates and labelled comments"
        )
    add_command("sql", _sql).add_argument("statement")
    follow_parser = add_command("follow", _follow, needs_data=False)
    follow_parser.add_argument("job", choices=STREAMS)
    follow_parser.add_argument("folder")
    match_parser = add_command("match-payments", _match_payments, needs_data=False)
    match_parser.add_argument("orders")
    match_parser.add_argument("payments")
    match_parser.add_argument(
        "--within-days", type=int, default=30, help="widest gap of a match"
    )
    match_parser.add_argument(
        "--disorder", default="1 day", help="how late a file may come"
    )
    match_parser.add_argument(
        "--splits", type=int, default=2, help="an order gets its square in tasks"
    )
    for stream_parser in (follow_parser, match_parser):
        stream_parser.add_argument(
            "--every", help='keep running and poll this often, such as "5 minutes"'
        )
        stream_parser.add_argument("--files-per-batch", type=int)
    return parser
