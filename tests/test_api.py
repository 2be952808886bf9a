"""Tests for API pagination and response log parsing. The API and all its responses are mocked."""

from __future__ import annotations

import json
import random
from datetime import datetime
from urllib.parse import parse_qs, urlsplit

import pytest

from paycohort.plans import ingestion
from paycohort.schema import HCP_ID
from paycohort.sources import api_log
from paycohort.sources.api_download import Downloader, HttpPageFetcher
from paycohort.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, create_data_dir, table


def make_page(page_id: int, offset: int, body, download_id: int = 1) -> tuple:
    body_text = body if isinstance(body, str) else json.dumps(body)
    return page_id, download_id, 2022, "WV", offset, datetime(2024, 1, 1), body_text


@pytest.mark.parametrize(("block_size", "fan_in"), [(2**14, 2**10), (16, 64), (2, 8)])
def test_resolves_long_page_chain_in_blocks(spark, block_size, fan_in):
    rng = random.Random(5)
    page_sizes = {
        (download_id, offset): rng.randint(1, 6)
        for download_id in range(4)
        for offset in range(-2, 150)
    }
    page_sizes |= {(1, offset): 0 for offset in range(90, 97)}
    page_sizes = {
        key: size
        for key, size in page_sizes.items()
        if not (key[0] == 2 and 40 <= key[1] < 47) and key != (3, 0)
    }
    expected = []
    for download_id in range(4):
        offset = 0
        while (
            offset < 140
            and (download_id, offset) in page_sizes
            and (download_id, offset) not in expected
        ):
            expected.append((download_id, offset))
            offset += page_sizes[download_id, offset]

    pages = [
        make_page(page_id, offset, {"count": 140, "results": [{}] * size}, download_id)
        for page_id, ((download_id, offset), size) in enumerate(page_sizes.items())
    ]
    chained_df = api_log.resolve_page_chains(
        api_log.parse_page_metadata(table(spark, "api_pages", pages)),
        block_size,
        fan_in,
    )
    assert_rows_equal(chained_df.select("download_id", "page_offset"), expected)


def test_only_well_formed_objects_with_results_array_are_valid(spark):
    valid = {
        ' {"count": 3, "results": []}\n': (0, 3),
        '{"results": [{}, null, 5], "count": 3}': (3, 3),
        '{"count": "3", "results": [{}]}': (1, None),
        '{"count": 3.0, "results": [{}]}': (1, None),
        '{"count": {"n": 3}, "results": [{}]}': (1, None),
    }
    invalid = [
        '{"results": []',
        '{"results": []} x',
        '{"results": []},{}',
        "{'results': []}",
        '[{"results": []}]',
        '{"results": 1}',
        "{}",
        "",
    ]
    bodies = [*valid, *invalid]
    metadata_rows = api_log.parse_page_metadata(
        table(
            spark, "api_pages", [make_page(i, 0, body) for i, body in enumerate(bodies)]
        )
    ).collect()
    actual = {
        bodies[row.page_id]: (row.n_records, row.announced_count)
        for row in metadata_rows
    }
    assert actual == valid | dict.fromkeys(invalid, (None, None))


def test_ingestion_quarantines_invalid_pages_and_reports_incomplete_downloads(
    spark, tmp_path, caplog
):
    pages = [
        make_page(1, 0, "<html>"),
        make_page(2, 0, {"count": 5, "results": [{HCP_ID: "a", "other": "x"}, 7]}),
        make_page(3, 2, "{"),
    ]
    data_dir = create_data_dir(tmp_path / "data", api_pages=pages)
    warehouse = Warehouse(spark, tmp_path / "out")
    for _ in range(2):
        assert_rows_equal(
            ingestion.ingest_api_pages(spark, data_dir, warehouse.root),
            [("a", *[None] * 8), [None] * 9],
        )
    assert_rows_equal(
        warehouse.read("unusable_pages").select("page_id", "unusable_body"),
        [(1, "<html>"), (3, "{")],
    )
    assert_rows_equal(
        warehouse.read("download_audit"), [(1, 2022, "WV", 3, 2, 1, 2, 5, "short", 2)]
    )
    assert "1 downloads do not match" in caplog.text


def fake_api(record_counts: dict[str, int], down_from: int = 10**9):
    """Return a Downloader backed by a flaky mock API.

    Every third offset returns a partial page, every request fails on its first attempt,
    and offsets at or above `down_from` always fail.
    """
    seen_requests = set()

    def fetch(year: int, state: str, offset: int, limit: int) -> str | None:
        if offset >= down_from or (year, state, offset) not in seen_requests:
            seen_requests.add((year, state, offset))
            return None if offset % 2 else '{"message": "slow down"}'
        end = min(
            offset + (limit if offset % 3 else max(limit // 2, 1)), record_counts[state]
        )
        return json.dumps(
            {
                "count": record_counts[state],
                "results": [
                    {HCP_ID: f"{year} {state} {i}"} for i in range(offset, end)
                ],
            }
        )

    return Downloader(fetch, page_size=10, pages_per_stretch=3, pause_seconds=0)


def test_resumed_download_ingests_each_record_exactly_once(spark, tmp_path):
    record_counts = {"WV": 121, "CA": 4, "AK": 0}
    audit_df = ingestion.download_pages(
        spark,
        tmp_path,
        list(record_counts),
        [2022, 2023],
        fake_api(record_counts, down_from=50),
    )
    assert_rows_equal(
        audit_df.select("state_filter", "status"),
        [("WV", "short"), ("CA", "complete"), ("AK", "complete")] * 2,
    )

    audit_df = ingestion.download_pages(
        spark, tmp_path, list(record_counts), [2022, 2023], fake_api(record_counts)
    )
    assert {row.status for row in audit_df.collect()} == {"complete"}
    assert {
        row.n_requests for row in audit_df.filter("state_filter = 'CA'").collect()
    } == {2}
    expected = [
        (f"{year} {state} {i}",)
        for year in (2022, 2023)
        for state, count in record_counts.items()
        for i in range(count)
    ]
    assert_rows_equal(
        ingestion.ingest_api_pages(spark, tmp_path).select(HCP_ID), expected
    )


def test_request_url_includes_dataset_id_and_server_side_filter():
    url = urlsplit(
        HttpPageFetcher("https://api.invalid/1", {2022: "abc"}).url(
            2022, "WV", 1000, 500
        )
    )
    assert url.path == "/1/datastore/query/abc/0"
    assert parse_qs(url.query) == {
        "limit": ["500"],
        "offset": ["1000"],
        "conditions[0][property]": ["recipient_state"],
        "conditions[0][value]": ["WV"],
        "conditions[0][operator]": ["="],
    }


def test_fetcher_returns_none_for_unreachable_source(tmp_path):
    assert HttpPageFetcher(tmp_path.as_uri())(2022, "WV", 0, 500) is None
