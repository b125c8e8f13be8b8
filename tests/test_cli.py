"""End-to-end CLI tests of the warehouse lifecycle, using synthetic CSV exports."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import rows_of, make_source_records
from vendamart.cli import main
from vendamart.model.logs import QUALITY_LOG
from vendamart.model.raw import SOURCES, business_columns
from vendamart.model.summaries import SUMMARIES
from vendamart.reconcile.quarantine import QUARANTINE
from vendamart.storage.warehouse import LAYER_TABLES


def write_source_csvs(source_dir: Path, **overrides) -> str:
    """Write nine CSVs with business columns only. Sources without overrides get one default row."""
    source_dir.mkdir()
    for name in SOURCES:
        with open(
            source_dir / f"shop_{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, business_columns(name), extrasaction="ignore")
            writer.writeheader()
            writer.writerows(make_source_records(name, overrides.get(name, [{}])))
    return str(source_dir)


def test_full_load_overwrites_tables_logs_and_summaries(warehouse, tmp_path, capsys):
    old_dir = write_source_csvs(tmp_path / "old", sellers=[{"seller_id": "gone"}])
    new_dir = write_source_csvs(tmp_path / "new", customers=[{"customer_state": "zz"}])
    for source_dir in (old_dir, new_dir):
        main(["full-load", warehouse.root, source_dir, "--line-breaks", "reviews"])
    assert rows_of(warehouse.star()["dim_seller"], "seller_id") == [("s1",)]
    assert warehouse.table(QUALITY_LOG).read().count() == 11
    summaries = {name: warehouse.table(spec).read() for name, spec in SUMMARIES.items()}
    assert rows_of(summaries["mv_geographic_sales"]) == [
        ("ZZ", "SP", 1, 0.0, 1, 10, 2.0)
    ]
    assert rows_of(summaries["mv_category_performance"]) == [
        ("cestos", "baskets", 1, 10, 5.0)
    ]
    assert summaries["mv_etl_audit"].filter("duration_seconds > 0").count() == 18

    capsys.readouterr()
    statement = """SELECT day_name || '/' || order_status AS answer
        FROM fact_sales JOIN dim_time USING (time_key) JOIN rdl_orders USING (order_id)"""
    main(["sql", warehouse.root, statement])
    assert "Wednesday/delivered" in capsys.readouterr().out

    # A second, malformed file that only fails at read time must leave every table unchanged.
    rows_before = [rows_of(warehouse.table(spec).read()) for spec in LAYER_TABLES]
    Path(old_dir, "z_sellers.csv").write_text("a,b,c,d\n1,2,3,4\n")
    with pytest.raises(Exception, match="z_sellers"):
        main(["full-load", warehouse.root, old_dir])
    assert [
        rows_of(warehouse.table(spec).read()) for spec in LAYER_TABLES
    ] == rows_before


def test_successive_csv_loads_get_distinct_surrogate_keys(warehouse, tmp_path, capsys):
    main(["load", warehouse.root, write_source_csvs(tmp_path / "monday")])
    main(
        [
            "load",
            warehouse.root,
            write_source_csvs(tmp_path / "tuesday", customers=[{"customer_id": "c2"}]),
        ]
    )
    keys = rows_of(warehouse.star()["dim_customer"], "customer_key")
    assert len(keys) == len(set(keys)) == 2
    for command in ("compact", "refresh", "quality", "summaries"):
        main([command, warehouse.root])
    main(["reports", warehouse.root, "sales_by_city"])
    assert "Vila Nova" in capsys.readouterr().out


def test_reloading_files_does_not_duplicate_orders_with_null_id(warehouse, tmp_path):
    source_dir = write_source_csvs(
        tmp_path / "plain files", orders=[{}, {"order_id": None}]
    )
    for _ in range(2):
        main(["load", warehouse.root, source_dir])
    assert warehouse.reconciled()["orders"].count() == 2


def test_inspect_quarantines_invalid_rows_without_loading(warehouse, tmp_path):
    main(
        [
            "inspect",
            warehouse.root,
            write_source_csvs(tmp_path / "csv", sellers=[{}, {}]),
        ]
    )
    quarantine_df = warehouse.table(QUARANTINE).read()
    assert rows_of(quarantine_df, "table_name", "reason") == [
        ("sellers", "repeated key")
    ]
    assert warehouse.reconciled()["sellers"].isEmpty()


def test_load_fails_without_source_files(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["load", warehouse.root, str(tmp_path)])


def test_reports_fail_on_missing_warehouse(warehouse):
    with pytest.raises(SystemExit):
        main(["reports", warehouse.root])
