"""Tests for size-limited CSV files and deliveries. All file corruption is simulated."""

import csv
import datetime as dt
import hashlib
import io
import itertools
import random
from decimal import Decimal
from pathlib import Path

import pytest

import lakeload
from lakeload.plans.delivery import (
    BrokenDelivery,
    export_delivery,
    read_delivery,
    verify_delivery,
)
from lakeload.queries.context import job_output
from lakeload.queries.raw_zone import export_sized_delivery
from lakeload.sources import csv_files, csv_packing
from lakeload.sources.datasets import read_dataset
from lakeload.workspace import create_literal_df
from tests.support import NOON, to_multiset, collect_rows


def get_file_stats(directory: Path) -> list[tuple]:
    """Return each file's name, size, checksum, row count and value bytes, using ``csv.reader``."""
    csv.field_size_limit(2**30)
    file_stats = []
    for file in directory.glob("*.csv"):
        data = file.read_bytes()
        _, *rows = csv.reader(io.StringIO(data.decode(), newline=""))
        value_bytes = sum(len(value.encode()) for row in rows for value in row)
        file_stats.append(
            (
                file.name,
                len(data),
                hashlib.sha256(data).hexdigest(),
                len(rows),
                value_bytes,
            )
        )
    return file_stats


def assert_at_most_one_small_file(file_stats: list[tuple], max_bytes: int) -> None:
    assert all(
        row_count == 1 or (row_count > 1 and size <= max_bytes)
        for _, size, _, row_count, _ in file_stats
    )
    assert sum(2 * size < max_bytes for _, size, *_ in file_stats) <= 1


@pytest.fixture
def long_values():
    rng = random.Random(1)
    lengths = [rng.choice([1, 9, 90, 900]) for _ in range(1500)] + [
        6_000,
        9_000,
        70_000,
    ] * 4
    return [(str(n), ('é"\n,' * length)[:length]) for n, length in enumerate(lengths)]


def test_long_values_are_packed_into_files_near_size_limit(
    spark, tmp_path, long_values, monkeypatch
):
    monkeypatch.setattr(csv_packing, "SMALL_FILES_PER_TASK", 4)
    input_df = create_literal_df(spark, long_values, "id string, note string")
    path = tmp_path / "in"
    for num_partitions, min_fill_ratio in ((2, 0.85), (60, 0.5)):
        lakeload.land_csv(
            input_df.repartition(num_partitions), str(path), max_bytes=30_000
        )
        file_stats = get_file_stats(path)
        assert_at_most_one_small_file(file_stats, 30_000)
        assert sum(
            min(size, 30_000) for _, size, *_ in file_stats
        ) > min_fill_ratio * 30_000 * len(file_stats)
        assert to_multiset(
            lakeload.read_csv(spark, str(path), **lakeload.LOSSLESS)
        ) == to_multiset(long_values)
    assert [entry.name for entry in tmp_path.iterdir()] == ["in"]


def test_file_size_is_limited_by_default(spark, tmp_path, long_values, monkeypatch):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 200_000)
    input_df = create_literal_df(spark, long_values, "id string, note string")
    lakeload.land_csv(input_df.coalesce(1).union(input_df.limit(1)), str(tmp_path))
    assert max(size for _, size, *_ in get_file_stats(tmp_path)) <= 200_000
    landed_df = lakeload.read_csv(spark, str(tmp_path), **lakeload.LOSSLESS)
    assert to_multiset(landed_df) == to_multiset(long_values + long_values[:1])


@pytest.mark.parametrize("schema", ["a string", '`a,"b` string, `c.d` string'])
def test_special_characters_round_trip_through_packing(spark, tmp_path, schema):
    char_sequences = [
        itertools.product('a ,"\\\n\r\0#\ufeff', repeat=length) for length in range(5)
    ]
    texts = [None, *("".join(chars) for chars in itertools.chain(*char_sequences))]
    rows = [(text, text)[: schema.count("string")] for text in texts]
    input_df = create_literal_df(spark, rows, schema)
    lakeload.land_csv(input_df, str(tmp_path), max_bytes=20_000)
    landed_df = lakeload.read_csv(spark, str(tmp_path), **lakeload.LOSSLESS)
    assert landed_df.columns == input_df.columns
    assert to_multiset(landed_df) == to_multiset(
        [value or None for value in row] for row in rows
    )


@pytest.mark.parametrize("rows", [0, 2])
def test_typed_values_round_trip_with_limit_below_header_size(spark, tmp_path, rows):
    instant = NOON.replace(microsecond=5, tzinfo=dt.timezone.utc)
    typed_rows = [
        (1, Decimal("0.10"), 1 / 3, dt.datetime(2024, 3, 10, 2, 30), instant),
        (None,) * 5,
    ]
    schema = "n int, cents decimal(38,2), x double, at timestamp_ntz, instant timestamp"
    lakeload.land_csv(
        create_literal_df(spark, typed_rows[:rows], schema), str(tmp_path), max_bytes=1
    )
    assert len(get_file_stats(tmp_path)) == max(1, rows)
    landed_df = lakeload.read_csv(spark, str(tmp_path), schema, **lakeload.LOSSLESS)
    assert to_multiset(landed_df) == to_multiset(typed_rows[:rows])


def test_job_reports_written_files_and_preserves_values(spark, data_dir, tmp_path):
    with job_output(str(tmp_path)):
        reported_stats = collect_rows(
            export_sized_delivery(spark, data_dir, max_bytes=4000)
        )
    (path,) = tmp_path.glob("*/delivery")
    assert to_multiset(reported_stats) == to_multiset(get_file_stats(path / "data"))
    assert_at_most_one_small_file(reported_stats, 4000)
    input_rows = collect_rows(read_dataset(spark, data_dir, "extended_transactions"))
    delivered = read_delivery(spark, str(path)) if reported_stats else []
    assert to_multiset(delivered) == to_multiset(
        [value or None for value in row] for row in input_rows
    )


def test_verify_reports_corruption_and_rerun_removes_stale_files(spark, tmp_path):
    path = tmp_path / "delivery"
    input_df = spark.range(100, 130, 1, 1)
    with pytest.raises(BrokenDelivery, match="lacks its manifest"):
        verify_delivery(spark, str(path))
    export_delivery(input_df, str(path), 40)
    altered_file, renamed_file, *_ = (path / "data").glob("*.csv")
    altered_file.write_bytes(altered_file.read_bytes().replace(b"\n1", b"\n2", 1))
    renamed_file.rename(path / "data" / "other.csv")
    with pytest.raises(BrokenDelivery, match="3 files differ") as exc_info:
        verify_delivery(spark, str(path))
    for message in (
        f"{altered_file.name} is altered",
        f"{renamed_file.name} is missing",
        "other.csv is extra",
    ):
        assert message in str(exc_info.value)

    manifest_df = export_delivery(input_df, str(path), 4000)
    assert (
        to_multiset(manifest_df)
        == to_multiset(verify_delivery(spark, str(path)))
        == to_multiset(get_file_stats(path / "data"))
    )
    assert manifest_df.count() == 1
