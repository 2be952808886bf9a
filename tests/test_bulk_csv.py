"""Tests that bulk export parsing matches Python's csv module. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from paycohort.plans import ingestion
from paycohort.schema import HCP_ID, SOURCE_COLUMNS, YEAR
from paycohort.sources import bulk_csv
from paycohort.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, table


def parse_csv_contents(spark, *contents):
    return bulk_csv.parse_files(
        table(
            spark,
            "bulk_files",
            [(i, f"{i}.csv", text) for i, text in enumerate(contents)],
        )
    )


def test_ingestion_matches_csv_module_on_generated_files(spark, data_root, tmp_path):
    accepted, rejected = [], []
    for file in pq.read_table(data_root / "sf0.01" / "bulk_files.parquet").to_pylist():
        lines = io.StringIO((file["content"] or "").removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        for record_no, record in enumerate(records, start=1):
            if len(record) == len(header):
                values = {
                    name.strip().lower(): value
                    for name, value in zip(header[::-1], record[::-1], strict=True)
                }
                accepted.append(
                    (file["file_id"], record_no, *map(values.get, SOURCE_COLUMNS))
                )
            else:
                rejected.append((file["file_id"], record_no))

    assert_rows_equal(
        ingestion.ingest_bulk_files(spark, data_root / "sf0.01", tmp_path), accepted
    )
    quarantine_df = Warehouse(spark, tmp_path).read("rejected_records")
    assert rejected
    assert_rows_equal(quarantine_df.select("file_id", "record_no"), rejected)
    assert_rows_equal(
        ingestion.rejected_bulk_records(spark, data_root / "sf0.01"), quarantine_df
    )


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text('a ,"\\\r\né\ufeff', max_size=5)] * 2), min_size=15)
)
def test_arbitrary_text_round_trips(spark, records):
    files = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        files.append(io.StringIO())
        csv.writer(files[-1], quoting=quoting).writerows([(HCP_ID, YEAR), *records])
    accepted_df = bulk_csv.get_accepted_records(
        parse_csv_contents(spark, *(file.getvalue() for file in files))
    )
    assert_rows_equal(
        accepted_df.select("record_no", HCP_ID, YEAR),
        [(record_no, *record) for record_no, record in enumerate(records, 1)] * 2,
    )


def test_headers_are_normalised_before_matching(spark):
    content = f'\ufeff\r\n\n" Program_Year ",extra,\t{HCP_ID.upper()},program_year\r\n2022,x,"",1999\r\n\r\n,,7 ,'
    accepted_df = bulk_csv.get_accepted_records(
        parse_csv_contents(
            spark, content, f'\ufeff"{YEAR}"\n1', None, "", "\ufeff", f"{HCP_ID}\n"
        )
    )
    assert_rows_equal(
        accepted_df.select("record_no", HCP_ID, YEAR, "nature"),
        [(1, "", "2022", None), (2, "7 ", "", None), (1, None, "1", None)],
    )


def test_malformed_records_keep_their_record_numbers(spark):
    parsed_df = parse_csv_contents(
        spark,
        f'{HCP_ID},{YEAR}\n1\n5" disk,2022\n1,2,3\n \n4,"open\n5,2022\n',
        f'{HCP_ID},{YEAR}\n1,2,"\n',
    )
    assert_rows_equal(
        bulk_csv.get_accepted_records(parsed_df).select("record_no", HCP_ID),
        [(2, '5" disk')],
    )
    assert_rows_equal(
        bulk_csv.get_rejected_records(parsed_df),
        [
            (0, 1, "too few fields", "1"),
            (0, 3, "too many fields", "1,2,3"),
            (0, 4, "too few fields", " "),
            (0, 5, "unclosed quote", '4,"open\n5,2022\n'),
            (1, 1, "unclosed quote", '1,2,"\n'),
        ],
    )


def test_long_field_is_not_truncated(spark):
    accepted_df = bulk_csv.get_accepted_records(
        parse_csv_contents(spark, f'{HCP_ID}\n"' + 'a"",\n' * 200_000 + '"')
    )
    assert accepted_df.first()[HCP_ID] == 'a",\n' * 200_000
