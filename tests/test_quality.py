"""Tests for sales data quality checks and repairs beyond a single run on static tables."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfpulse.quality import keying, publishing, repeats
from shelfpulse.quality.catalogs import BrandMaster
from shelfpulse.quality.corrections import CorrectableSales
from shelfpulse.quality.queries import clean_sales_publish
from shelfpulse.rollups.targets import ROLLUPS
from shelfpulse.sinks.releases import Release
from tests.building import at, make_sale, settings, list_parquet_files
from tests.comparison import column, get_physical_plan, readers_of, rows


def test_keep_latest_loads_preserves_duplicates_within_load_and_is_idempotent(tables):
    latest = make_sale(loaded_at="2019-12-12")
    records = tables.sales(
        make_sale(qty=7), make_sale(), latest, latest, make_sale(file_id=2)
    )
    deduplicated = repeats.keep_latest_loads(records)

    assert rows(deduplicated) == rows(
        tables.sales(latest, latest, make_sale(file_id=2))
    )
    assert rows(repeats.keep_latest_loads(deduplicated)) == rows(deduplicated)


def test_duplicate_file_detection_is_exact_when_all_fingerprints_collide(
    tables, monkeypatch
):
    monkeypatch.setattr(
        repeats, "fingerprint", lambda *_: F.max(lit(0)).alias("fingerprint")
    )
    brands_by_file = {
        1: ["a", "a", None],
        2: ["a", None, None],
        3: ["a", "a", ""],
        4: [None, "a", "a"],
        5: [None, None, "a"],
    }
    records = [
        make_sale(brand=b, file_id=id_)
        for id_, brands in brands_by_file.items()
        for b in brands
    ]
    assert rows(repeats.find_duplicate_files(tables.sales(*records))) == [
        (4, 1, 3, 3),
        (5, 2, 3, 3),
    ]


@pytest.fixture
def correctable(spark, tables, output):
    sales = CorrectableSales(spark, output)
    superseded = [make_sale("2019-10-01"), make_sale("2019-11-01"), make_sale(None)]
    unregistered = [
        make_sale("2019-11-02", 5, file_id=9),
        make_sale("2019-12-01", 7, file_id=9),
    ]
    sales.add(tables.sales(*superseded, *unregistered), "opening")
    return sales


@pytest.fixture
def register(tables):
    metadata = {"file_name": "loja.xlsx", "received_at": at("2019-12-01")}
    return tables.named(
        "sale_files", metadata | {"file_id": 1}, metadata | {"file_id": 2}
    )


RESTATED_TOTALS = [(2019, 11, 1, 5, 1), (2019, 12, 1, 7, 0)]


def test_empty_correction_deletes_superseded_rows_and_clears_months(
    correctable, register, output
):
    december_files = correctable.records.read([(2019, 12)]).inputFiles()
    assert correctable.apply_corrections(register)
    files_after = list_parquet_files(output)

    assert not correctable.apply_corrections(register)
    assert list_parquet_files(output) == files_after
    assert rows(correctable.totals.read()) == RESTATED_TOTALS
    assert column(correctable.records.read(), "file_id") == [9, 9]
    assert correctable.records.read([(2019, 12)]).inputFiles() == december_files


def test_corrections_recover_from_failure_between_writes(
    spark, correctable, register, output
):
    correctable.records.keep_only = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        correctable.apply_corrections(register)

    restarted = CorrectableSales(spark, output)
    assert restarted.apply_corrections(register)
    assert rows(restarted.totals.read()) == RESTATED_TOTALS


def broadcast_limit(spark, size):
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": size})


def make_file_versions(tables, *file_ids):
    metadata = {"file_name": "loja.xlsx", "received_at": at("2019-12-01")}
    return tables.named(
        "sale_files", *[metadata | {"file_id": file_id} for file_id in file_ids]
    )


# The lower broadcast threshold fits one month's superseded files, but not the full set.
@pytest.mark.parametrize("limit", ["10m", "100"])
def test_corrections_do_not_sort_or_shuffle_records(spark, tables, correctable, limit):
    with broadcast_limit(spark, limit), readers_of(
        spark, "corrected_sales"
    ) as captured_dfs:
        correctable.apply_corrections(make_file_versions(tables, 1, *range(10, 30)))

    totals, *rewrites = captured_dfs
    assert ") Sort" not in get_physical_plan(totals) and len(rewrites) == 3
    for df in rewrites:
        # If the DataFrame included year and month, the write itself would sort by them.
        assert set(df.columns) == set(make_sale())
        assert ") Sort" not in get_physical_plan(
            df
        ) and ") Exchange" not in get_physical_plan(df)
    assert rows(correctable.totals.read()) == RESTATED_TOTALS


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_corrections_count_duplicate_and_incomplete_records(
    spark, tables, output, limit
):
    retained = [make_sale(file_id=None)] * 2 + [
        make_sale(None, None, file_id=3, brand=None)
    ] * 2
    sales = CorrectableSales(spark, output)
    sales.add(
        tables.sales(*retained, make_sale(), make_sale(), make_sale(None, 5)), "monday"
    )
    sales.add(
        tables.sales(make_sale(file_id=2), make_sale(loaded_at="2019-12-12")), "tuesday"
    )

    with broadcast_limit(spark, limit):
        assert sales.apply_corrections(make_file_versions(tables, None, 1, 1, 2, 3))

    assert rows(sales.totals.read()) == [(None, None, 2, None, 1), (2019, 12, 2, 2, 4)]
    assert rows(sales.records.read().drop("year", "month")) == rows(
        tables.sales(*retained)
    )


def test_brand_master_handles_out_of_order_and_replayed_batches(spark, tables, output):
    newer = tables.sales(
        make_sale("2019-12-05", brand_id=2, brand="Nova"),
        make_sale("2019-12-05", brand_id=2, brand="Outra"),
        make_sale("2019-12-09", brand_id=2, brand=""),
    )
    older = tables.sales(
        make_sale("2019-12-01", brand_id=1, brand="Mistyped"),
        make_sale("2019-12-01", brand_id=2, brand="Antiga"),
        make_sale(None, brand_id=3, brand=None),
    )
    master = BrandMaster(spark, output)
    master.start_from(tables.of("brand_id bigint, brand string", (1, "Aurora")))
    for sales in (newer, older, newer):
        master.merge_sales(sales)

    assert rows(master.read()) == [
        (1, "Aurora", False, at("2019-12-01")),
        (2, "Nova", True, at("2019-12-09")),
        (3, None, True, None),
    ]


def test_quantity_outliers_distinguish_product_codes_from_bulk_orders(tables):
    sales = tables.sales(
        *[make_sale(qty=qty) for qty in (*[2] * 9, 50, 5000, 7_891_000_000_000)]
    )
    severities = column(
        keying.find_quantity_outliers(sales).orderBy("size"), "severity"
    )
    assert severities == ["bulk_order", "doubtful", "product_code"]


@pytest.fixture
def publish(spark, tables, output):
    def publish_records(*records):
        file_registry = tables.of(
            "file_id bigint, file_name string, received_at timestamp_ntz",
            (2, "a", at("2019-12-01")),
            (3, "a", at("2019-12-02")),
        )
        catalogs = (
            tables.of("brand_id bigint, brand string", (1, "Listed")),
            tables.lines(),
        )
        publishing.publish_trusted_sales(
            tables.sales(*records), file_registry, *catalogs, output
        )
        return publishing.trusted_sales(spark, output)

    return publish_records


def test_each_record_is_published_or_rejected_and_rerun_replaces_release(publish):
    first = publish(make_sale(qty=7))
    second = publish(
        make_sale(qty=7),
        make_sale(loaded_at="2019-12-12"),
        make_sale(None, file_id=2),
        make_sale(file_id=4),
        make_sale("2091-01-01", None, file_id=5),
        make_sale(qty=None, file_id=5),
    )

    assert rows(second.read(publishing.CLEAN).select("brand", "line", "qty")) == [
        ("Listed", "Brumas", 1)
    ]
    assert rows(
        second.read(publishing.LEFT_OUT).select("file_id", "reason", "brand")
    ) == [
        (1, "reload", "Aurora"),
        (2, "superseded", "Aurora"),
        (4, "copied", "Aurora"),
        (5, "bad_date", "Aurora"),
        (5, "no_qty", "Aurora"),
    ]
    for release, qty in [(first, 7), (second, 1)]:
        assert [column(release.read(rollup.name), "qty") for rollup in ROLLUPS] == [
            [qty]
        ] * 4


def test_nothing_is_published_when_reconciliation_fails(
    spark, publish, output, monkeypatch
):
    monkeypatch.setattr(
        publishing, "_with_listed_name", lambda records, *_: records.limit(1)
    )
    with pytest.raises(RuntimeError, match="nothing was published"):
        publish(make_sale(), make_sale())
    with pytest.raises(FileNotFoundError):
        publishing.trusted_sales(spark, output)


def test_publish_reads_source_four_times_and_clean_table_once(
    spark, awkward_dir, output
):
    with readers_of(spark, "sale_records") as source_reads, readers_of(
        spark, "sales/"
    ) as clean_reads:
        clean_sales_publish(spark, awkward_dir, output)
    assert (len(source_reads), len(clean_reads)) == (4, 1)


def test_clean_and_rejected_tables_share_one_shuffle(spark, publish, monkeypatch):
    plans, original_write = {}, Release.write

    def write_spy(release, name, table):
        if name in (publishing.CLEAN, publishing.LEFT_OUT):
            plans[name] = get_physical_plan(table)
        return original_write(release, name, table)

    monkeypatch.setattr(Release, "write", write_spy)
    spark.catalog.clearCache()
    with broadcast_limit(spark, "-1"):
        publish(make_sale(), make_sale(file_id=2))

    assert ["InMemoryTableScan" in plan for plan in plans.values()] == [True, True]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_publish_keeps_null_file_id_duplicates_and_copies_of_superseded_files(
    spark, publish, limit
):
    with broadcast_limit(spark, limit):
        release = publish(
            *[
                make_sale(file_id=file_id, brand_id=None, brand=None)
                for file_id in (2, 2, 4, 4)
            ],
            make_sale(file_id=None),
            make_sale(file_id=None, loaded_at="2019-12-12"),
            make_sale(file_id=5, qty=3, loaded_at=None),
        )

    clean = release.read(publishing.CLEAN).select("file_id", "brand")
    rejected = release.read(publishing.LEFT_OUT).select("file_id", "reason")
    assert rows(clean) == [(None, "Listed"), (None, "Listed"), (4, None), (4, None)]
    assert rows(rejected) == [(2, "superseded"), (2, "superseded"), (5, "bad_date")]
    assert rows(release.read("sales_by_month")) == [(2019, 12, 4)]
