"""Tests for landing, crawling and repairing uploads, with synthetic malformed files and keys."""

import datetime as dt
import hashlib
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeload.functions.fields import TRANSACTION_FIELDS
from lakeload.operators.csv_repair import repair_lines
from lakeload.operators.salvage import salvage_rows
from lakeload.plans.transform import uploads_to_parquet
from lakeload.plans.zone_crawl import crawl_zone
from lakeload.sources import uploads as uploads_module
from lakeload.sources.crawler import file_inventory
from lakeload.sources.datasets import read_dataset
from lakeload.sources.raw_zone import land_objects, read_objects
from lakeload.sources.uploads import (
    get_latest_uploads,
    split_into_chunks,
    parse_rows_by_position,
)
from tests.awkward_data import HEADER, KEYS
from tests.support import (
    to_multiset,
    make_raw_df,
    collect_rows,
    sale,
    make_uploads_df,
    write_files,
)


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        str(f.relative_to(directory)): f.read_bytes()
        for f in directory.rglob("*")
        if f.is_file()
    }


def test_landing_overwrites_only_changed_objects(spark, tmp_path):
    zone = tmp_path / "raw zone"
    first_batch = [
        ("input/a.csv", "old"),
        ("input/b.csv.gz", "\ufeffb\r\n\u00e9"),
        ("input/c.csv", ""),
    ]
    land_objects(make_uploads_df(spark, first_batch), str(zone))
    assert read_files(zone) == {key: body.encode() for key, body in first_batch}
    original_mtime = (zone / "input/b.csv.gz").stat().st_mtime_ns

    second_batch = [("input/a.csv", "newer"), ("input/a.csv", "newest"), first_batch[1]]
    listing = (
        land_objects(make_uploads_df(spark, second_batch), str(zone))
        .orderBy("object_key")
        .first()
    )
    assert read_files(zone) == {
        key: body.encode() for key, body in [*first_batch, *second_batch]
    }
    assert (zone / "input/b.csv.gz").stat().st_mtime_ns == original_mtime
    assert (listing.upload_id, listing.size_bytes, listing.replaced) == (2, 6, 1)
    assert listing.sha256 == hashlib.sha256(b"newest").hexdigest()
    assert dict(
        collect_rows(read_objects(spark, str(zone)).select("object_key", "body"))
    ) == dict(first_batch + second_batch)


def test_landing_prevents_path_traversal_and_key_collisions(spark, tmp_path):
    uploads_df = make_uploads_df(spark, [(key, f"body of {key}") for key in KEYS])
    land_objects(uploads_df, str(tmp_path / "a" / "zone"))
    stored_files = read_files(tmp_path)
    assert all(name.startswith("a/zone/") for name in stored_files)
    assert sorted(stored_files.values()) == sorted(
        f"body of {key}".encode() for key in KEYS
    )


def test_object_keys_round_trip_and_load(spark, tmp_path):
    zone = str(tmp_path / "raw zone+")
    data_keys = [
        "input/ventas enero.csv",
        "input/a\u00f1o",
        "input/~1+1=2: x_",
        "input/" + "_." * 300,
    ]
    other_keys = [
        *KEYS,
        "a/" * 30 + "deep.csv",
        "input/.././/.",
        "k" * 400 + "/k",
        "input/a._COPYING_",
    ]
    files = {key: f"{HEADER}\n{','.join(sale(n))}" for n, key in enumerate(data_keys)}
    files |= dict.fromkeys(other_keys[::2], "") | dict.fromkeys(
        other_keys[1::2], HEADER
    )
    land_objects(make_uploads_df(spark, files.items()), zone)
    Path(zone, "by hand 100%+.csv").write_text("x")

    objects_df = read_objects(spark, zone)
    assert to_multiset(objects_df.select("object_key", "body")) == to_multiset(
        [*files.items(), ("by hand 100%+.csv", "x")]
    )
    assert Path(zone, "input", "ventas enero.csv").exists()
    assert uploads_to_parquet(
        objects_df, "input", str(tmp_path / "out")
    ).rows_kept == len(data_keys)


def test_inventory_lists_empty_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "a b", **{"full": "id\n1\n", "no bytes": "", "header": "id\n"}
    )
    inventory_df = file_inventory(spark, folder, "csv").select(
        "size_bytes", "row_count"
    )
    assert sorted(collect_rows(inventory_df)) == [(0, 0), (3, 0), (5, 1)]


def test_chunking_preserves_rows_and_distributes_them_across_partitions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(uploads_module, "LINES_PER_PIECE", 2)
    uploads_df = read_dataset(spark, awkward_dir, "csv_uploads")
    assert to_multiset(
        parse_rows_by_position(split_into_chunks(uploads_df))
    ) == to_multiset(parse_rows_by_position(uploads_df))
    single_upload_df = make_uploads_df(spark, [("a.csv", "id\n" + "1\n" * 100)])
    assert (
        parse_rows_by_position(split_into_chunks(single_upload_df))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_crawl_detects_headers_from_types_and_known_layouts(spark, tmp_path, database):
    files = [(f"text/{n}.csv", f"name {n},town\nother {n},city\n") for n in range(100)]
    files += [
        ("years/a.csv", "product,2024\nLamp,15\n"),
        ("ids/a.csv", "2024,1.5\n7,2.5\n"),
    ]
    files += [("shop/a.csv", "id,note\n1,a\n"), ("shop/b.csv", "note,id\nb,none\n")]
    uploads_df = make_uploads_df(spark, files)
    destination = str(tmp_path / "tables")
    columns_df = crawl_zone(uploads_df, database, destination).filter("position = 2")
    assert to_multiset(
        columns_df.select("folder", "has_header", "files", "row_count", "column_name")
    ) == to_multiset(
        [
            ("text", False, 100, 200, "column__2"),
            ("years", True, 1, 1, "2024"),
            ("ids", False, 1, 2, "column__2"),
            ("shop", True, 2, 2, "id"),
        ]
    )
    with pytest.raises(ValueError, match="4 layouts"):
        crawl_zone(uploads_df, database, destination, max_tables=3)


def test_crawl_merges_compatible_files_into_one_typed_table(spark, tmp_path, database):
    files = [
        ("shop/a.csv", "replaced,header\n1,2\n"),
        (
            "shop/a.csv",
            'id,Sale Price,note\n1,1.5,"a, \\"b\\""\nid,Sale Price,note\n\n2,2\n',
        ),
        ("shop/old/b.csv", "\ufeffID, sale.price ,NOTE\r\n3,3.5,c\r\n"),
        ("shop/c.csv", 'note,id,sale_price\n"d,e",4,4.5\n'),
        ("shop/d.csv", "id;sale_price;note\n5;5,5;f\n"),
        ("shop/e.csv", "6,2024-03-01\n7,2024-03-02\n"),
        ("shop/f.csv", "a,,A\n"),
        ("shop/empty.csv", ""),
        ("depot/a.csv", "id,sale_price,note\n8,x,g\n" + "9,1.5,h\n" * 9),
    ]
    destination = str(tmp_path / "tables")
    columns = crawl_zone(make_uploads_df(spark, files), database, destination).collect()

    first_columns = [row for row in columns if row.position == 1]
    tables = {
        (row.folder, row.separator, row.column_name): spark.table(
            f"{database}.{row.table_name}"
        )
        for row in first_columns
    }
    assert len(tables) == len(spark.catalog.listTables(database)) == 5
    merged_df = tables["shop", "comma", "id"]
    assert merged_df.dtypes == [
        ("id", "bigint"),
        ("sale_price", "double"),
        ("note", "string"),
    ]
    assert to_multiset(merged_df) == to_multiset(
        [(1, 1.5, 'a, "b"'), (2, 2.0, None), (3, 3.5, "c"), (4, 4.5, "d,e")]
    )
    assert collect_rows(tables["shop", "semicolon", "id"]) == [(5, "5,5", "f")]
    headerless_df = tables["shop", "comma", "column__1"]
    assert to_multiset(headerless_df) == to_multiset(
        [(6, dt.date(2024, 3, 1)), (7, dt.date(2024, 3, 2))]
    )
    assert tables["shop", "comma", "a"].columns == ["a", "column__2", "a__3"]
    assert tables["shop", "comma", "a"].count() == 0
    table_sizes = sorted((row.files, row.row_count) for row in first_columns)
    assert table_sizes == [(1, 0), (1, 1), (1, 2), (1, 10), (3, 4)]
    (price_column,) = [
        row for row in columns if (row.folder, row.position) == ("depot", 2)
    ]
    assert (price_column.data_type, price_column.usual_type) == ("string", "double")

    recrawled_row = crawl_zone(
        make_uploads_df(spark, files[4:5]), database, destination
    ).first()
    assert [table.name for table in spark.catalog.listTables(database)] == [
        recrawled_row.table_name
    ]
    assert recrawled_row.table_name in {row.table_name for row in columns}


def test_crawl_rejects_destination_overlapping_source(spark, tmp_path, database):
    zone = write_files(tmp_path, a="id\n1\n")
    with pytest.raises(ValueError, match="overlaps"):
        crawl_zone(read_objects(spark, zone), database, zone)
    assert (tmp_path / "a.csv").exists()


@pytest.mark.parametrize("folder", ["larger_dir", "awkward_dir"])
def test_crawled_tables_match_reported_counts(
    spark, request, tmp_path, database, folder
):
    uploads_df = read_dataset(spark, request.getfixturevalue(folder), "csv_uploads")
    columns = (
        crawl_zone(uploads_df, database, str(tmp_path / "out"))
        .filter("position = 1")
        .collect()
    )
    non_blank_df = get_latest_uploads(uploads_df).filter(
        r"body RLIKE r'[^\ufeff \r\n]'"
    )
    assert sum(row.files for row in columns) == non_blank_df.count()
    for row in columns:
        values = [
            first
            for first, *_ in collect_rows(spark.table(f"{database}.{row.table_name}"))
        ]
        assert (len(values), len(values) - values.count(None)) == (
            row.row_count,
            row.filled,
        )


@pytest.mark.parametrize(
    ("header", "line", "fields", "repairs", "outcome"),
    [
        (
            HEADER,
            "1,C1,pending, ,1/3/24",
            ("1", "C1", "pending", " ", "1/3/24"),
            "",
            "intact",
        ),
        (
            HEADER,
            '1,C1,"1,50",Lamp,2024-03-01',
            sale(1, "C1", "1.50"),
            "decimal_comma",
            "repaired",
        ),
        (
            HEADER,
            "1,C1,1,00,Lamp,2024-03-01,x",
            sale(1),
            "decimal_comma,extra_fields",
            "repaired",
        ),
        (
            HEADER,
            "1,C1,11,Lamp,2024-03-01,12",
            sale(1, amount="11"),
            "extra_fields",
            "repaired",
        ),
        (
            HEADER,
            "1,C1,1.00,2024-03-01",
            sale(1, product=None),
            "missing_fields",
            "incomplete",
        ),
        (
            HEADER,
            "1,C1,12345678,Lamp",
            sale(1, "C1", "12345678", date=None),
            "missing_fields",
            "incomplete",
        ),
        (
            HEADER,
            "1,C1,20240301",
            sale(1, "C1", None, None, "20240301"),
            "missing_fields",
            "incomplete",
        ),
        (HEADER, "1", ("1", *[None] * 4), "missing_fields", "incomplete"),
        (HEADER, HEADER, (None,) * 5, "", "not_data"),
        ("amount,date", HEADER, (None,) * 5, "", "not_data"),
        (HEADER, ",,,,", (None,) * 5, "", "not_data"),
        (
            HEADER + ",till",
            "1,C1,1.00,Lamp,2024-03-01",
            sale(1),
            "missing_fields",
            "repaired",
        ),
        ("", "1,C1,1.00,Lamp,2024-03-01", sale(1), "no_header", "repaired"),
        (
            HEADER.replace(",", ";"),
            "1;C1;1,00;Lamp;2024-03-01",
            sale(1),
            "separator,decimal_comma",
            "repaired",
        ),
        (
            "amount,date",
            "1,00,2024-03-01",
            (None, None, "1.00", None, "2024-03-01"),
            "column_order,decimal_comma",
            "incomplete",
        ),
    ],
)
def test_repair_selects_most_plausible_parse(
    spark, header, line, fields, repairs, outcome
):
    repaired_df = repair_lines(
        make_uploads_df(spark, [("a.csv", f"{header}\n{line}\n")])
    )
    assert collect_rows(repaired_df) == [(1, 2, *fields, repairs, outcome)]


def test_repair_recovers_corrupted_sample_rows(spark, sample_dir):
    rng = random.Random(6)
    raw_rows = collect_rows(
        read_dataset(spark, sample_dir, "raw_transactions").select(*TRANSACTION_FIELDS)
    )
    sales = [
        row
        for row in raw_rows
        if all(row) and "," not in row[2] and row != TRANSACTION_FIELDS
    ]
    files, expected = [], []
    for column_order in ([0, 1, 2, 3, 4], [4, 0, 1, 3, 2], [1, 0, 3, 2, 4]):
        lines = [",".join(TRANSACTION_FIELDS[n] for n in column_order)]
        for row in sales:
            corrupted_row, expected_row = list(row), list(row)
            corruption = rng.choice(
                ["decimal comma", "comma in product", "lost field", "surplus"]
            )
            if corruption == "decimal comma":
                corrupted_row[2] = row[2].replace(".", ",")
            elif corruption == "comma in product":
                corrupted_row[3] = expected_row[3] = row[3] + ", large, blue"
            elif corruption == "lost field" and "," not in row[3]:
                missing_index = rng.randrange(5)
                corrupted_row[missing_index] = expected_row[missing_index] = None
            extra_fields = ["x"] if corruption == "surplus" else []
            lines.append(
                ",".join(
                    [
                        corrupted_row[n]
                        for n in column_order
                        if corrupted_row[n] is not None
                    ]
                    + extra_fields
                )
            )
            expected.append((len(files) + 1, len(lines), *expected_row))
        files.append((f"{len(files)}.csv", "\n".join(lines)))

    uploads_df = make_uploads_df(spark, files)
    repaired_matches = to_multiset(
        repair_lines(uploads_df).drop("repairs", "outcome")
    ) & to_multiset(expected)
    baseline_matches = to_multiset(parse_rows_by_position(uploads_df)) & to_multiset(
        (row[0], *row[2:]) for row in expected
    )
    assert repaired_matches.total() >= 0.97 * len(expected)
    assert baseline_matches.total() < 0.2 * len(expected)


def test_repair_returns_one_row_per_data_line(spark, awkward_dir):
    uploads_df = read_dataset(spark, awkward_dir, "csv_uploads")
    repaired_df = repair_lines(uploads_df)
    headerless_df = (
        repaired_df.filter("repairs LIKE 'no_header%'").select("upload_id").distinct()
    )
    assert (
        repaired_df.count()
        == parse_rows_by_position(uploads_df).count() + headerless_df.count()
    )


def test_salvage_parses_rejected_values_in_alternate_formats(spark):
    march_first = dt.date(2024, 3, 1)
    cases = {
        ("TX-007", "$-1.50", "01/03/2024"): (
            7,
            Decimal("-1.50"),
            march_first,
            "$",
            True,
            False,
        ),
        ("7", "1", "13/03/2024"): (
            7,
            Decimal("1.00"),
            dt.date(2024, 3, 13),
            None,
            False,
            True,
        ),
        ("7", "1", "03.03.2024"): (
            7,
            Decimal("1.00"),
            dt.date(2024, 3, 3),
            None,
            False,
            True,
        ),
        (" 7.0", "1,5 EUR", "20240301"): (
            7,
            Decimal("1.50"),
            march_first,
            "EUR",
            False,
            True,
        ),
        ("000", "2", "2024-03-01 10:00:00"): (
            0,
            Decimal("2.00"),
            march_first,
            None,
            False,
            True,
        ),
        ("7.5", "1,500", "02/30/2024"): (None, None, None, None, False, False),
        ("7", "NULL", "2024-03-01 "): (7, None, march_first, None, False, False),
    }
    rows = [sale(id, "C1", amount, "Lamp", date) for id, amount, date in cases]
    salvaged_df = salvage_rows(make_raw_df(spark, [*rows, sale(1), sale("x", None)]))
    assert to_multiset(salvaged_df) == to_multiset(
        (1, *row, *parsed) for row, parsed in zip(rows, cases.values())
    )
