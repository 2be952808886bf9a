"""Extract payments from the request log of the paginated payments API.

A download starts at offset 0 and advances by each page's record count, forming a page chain. The log
also contains failures, retries and overlapping pages, so only pages on the chain are used. The chain
is resolved from page metadata; the response bodies, which make up nearly all of the data, are only
scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from paycohort.operators.skew import broadcast_if_small, prepare_lookup
from paycohort.runtime import materialise
from paycohort.schema import INPUT_SCHEMAS, LONG, TEXT, struct
from paycohort.sources.tables import rename_source_columns

DOWNLOAD_KEYS = ["download_id", "dataset_year", "state_filter"]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RECORD_SCHEMA = INPUT_SCHEMAS["payments_raw"]


def parse_page_metadata(pages: DataFrame) -> DataFrame:
    """Parse `n_records` and `announced_count` from each logged response body.

    `n_records` is null for an invalid page: one that is not a JSON object with a `results` array.
    The body is retained only for invalid pages, as `unusable_body`.
    """
    # Spark stops parsing after the first JSON value. Wrap the body in an array so trailing text is an error.
    wrapped_body = F.concat(F.lit("["), F.col("body"), F.lit(",null]"))

    def parse_responses(record_type: DataType) -> Column:
        return F.from_json(
            wrapped_body, ArrayType(_response_schema(record_type)), _STRICT_JSON_OPTIONS
        )

    response = F.when(F.array_size("replies") == 2, F.get("replies", 0))
    # Parse records as empty structs to skip their fields. If any is not an object, count them as strings instead.
    fallback_count = F.when(
        response.isNotNull(), F.array_size(F.get(parse_responses(TEXT), 0)["results"])
    )
    count_columns = {
        "n_records": F.coalesce(F.array_size(response["results"]), fallback_count).cast(
            "long"
        ),
        "announced_count": response["count"],
    }
    unusable_body = F.when(F.col("n_records").isNull(), F.col("body")).alias(
        "unusable_body"
    )
    parsed = pages.withColumn("replies", parse_responses(struct())).withColumns(
        count_columns
    )
    return parsed.select(
        "page_id", *DOWNLOAD_KEYS, "page_offset", *count_columns, unusable_body
    )


def resolve_page_chains(
    page_metadata: DataFrame, block_size: int = 2**14, fan_in: int = 2**10
) -> DataFrame:
    """Return metadata for the pages on each download's chain, with the first page's `announced_count`.

    Valid pages are deduplicated by offset, keeping the earliest. A chain ends at a gap, at an empty
    page, or when it reaches the announced count; without a count it ends after the first page.
    """
    offset = F.col("page_offset")
    deduplicated_pages = materialise(
        page_metadata.filter(F.col("n_records").isNotNull() & (offset >= 0))
        .groupBy(*DOWNLOAD_KEYS, offset)
        .agg(
            F.min("page_id").alias("page_id"),
            *(
                F.min_by(name, "page_id").alias(name)
                for name in ("n_records", "announced_count")
            ),
        )
    )
    links = deduplicated_pages.select(
        *DOWNLOAD_KEYS, offset, F.try_add(offset, "n_records").alias("next_offset")
    )
    max_offset, n_started = deduplicated_pages.agg(
        F.coalesce(F.max(offset), F.lit(0)), F.count_if(offset == 0)
    ).first()
    announced_counts = broadcast_if_small(
        deduplicated_pages.filter(offset == 0).select(
            *DOWNLOAD_KEYS, "announced_count"
        ),
        n_started,
    )
    return (
        deduplicated_pages.drop("announced_count")
        .join(
            _find_reachable_offsets(links, max_offset, block_size, fan_in),
            [*DOWNLOAD_KEYS, "page_offset"],
            "left_semi",
        )
        .join(announced_counts, DOWNLOAD_KEYS)
        .filter((offset == 0) | (offset < F.col("announced_count")))
    )


def _find_reachable_offsets(
    links: DataFrame, max_offset: int, block_size: int, fan_in: int
) -> DataFrame:
    """Find the offsets reachable from 0 via `links`, without processing a large download in a single task.

    Offsets are partitioned into blocks. Traversing a block from each candidate entry offset yields a
    skip link across it. The skip links form a much shorter chain, which is resolved recursively to
    find each block's actual entry offset.
    """
    offset = F.col("page_offset")
    next_offset = F.col("next_offset")
    entry = F.col("entry")

    def get_block_start(position: Column) -> Column:
        return (position - position % block_size).alias("block")

    # Each offset has one link, so block size bounds the list size. Recursive calls have about one link per sub-block.
    blocks = links.groupBy(*DOWNLOAD_KEYS, get_block_start(offset)).agg(
        F.sort_array(F.collect_list(F.struct(offset, next_offset))).alias("links")
    )

    def join_blocks(entries: DataFrame) -> DataFrame:
        return entries.select(*DOWNLOAD_KEYS, entry, get_block_start(entry)).join(
            blocks, [*DOWNLOAD_KEYS, "block"]
        )

    if max_offset < block_size:
        blocks_with_entry = blocks.withColumn("entry", F.lit(0).cast("long"))
    else:
        candidate_entries = F.array(
            F.when(offset == 0, offset),
            F.when(
                get_block_start(next_offset) != get_block_start(offset), next_offset
            ),
        )
        entries = links.select(
            *DOWNLOAD_KEYS, F.explode(F.array_compact(candidate_entries)).alias("entry")
        ).distinct()
        skip_links = join_blocks(entries).select(
            *DOWNLOAD_KEYS,
            entry.alias("page_offset"),
            _traverse_block_links()["at"].alias("next_offset"),
        )
        reachable_entries = _find_reachable_offsets(
            materialise(skip_links), max_offset, block_size * fan_in, fan_in
        )
        blocks_with_entry = join_blocks(
            reachable_entries.withColumnRenamed("page_offset", "entry")
        )
    return blocks_with_entry.select(
        *DOWNLOAD_KEYS,
        F.explode(_traverse_block_links()["visited"]).alias("page_offset"),
    )


def _traverse_block_links() -> Column:
    """Traverse a block's sorted `links` from `entry`, returning the `visited` offsets and the final offset (`at`)."""

    def follow_link(acc: Column, link: Column) -> Column:
        next_state = F.struct(
            link["next_offset"].alias("at"),
            F.array_append(acc["visited"], acc["at"]).alias("visited"),
        )
        return F.when(link["page_offset"] == acc["at"], next_state).otherwise(acc)

    initial_state = F.struct(
        F.col("entry").alias("at"), F.array().cast("array<long>").alias("visited")
    )
    return F.aggregate("links", initial_state, follow_link)


def extract_records(
    pages: DataFrame, page_metadata: DataFrame, chained_pages: DataFrame
) -> DataFrame:
    """Explode the chained pages into one row per raw payment, including the download keys."""
    # The excluded pages are usually few enough to broadcast, which avoids shuffling the response bodies.
    excluded_page_ids = prepare_lookup(
        page_metadata.join(chained_pages, "page_id", "left_anti").select("page_id")
    )
    included_pages = pages.join(excluded_page_ids, "page_id", "left_anti")

    def parse_results(record_type: DataType) -> Column:
        return F.from_json("body", _response_schema(record_type), _STRICT_JSON_OPTIONS)[
            "results"
        ]

    fallback_records = F.transform(
        parse_results(TEXT),
        lambda record_json: F.from_json(record_json, _RECORD_SCHEMA),
    )
    return rename_source_columns(
        included_pages.select(
            *DOWNLOAD_KEYS,
            F.inline(F.coalesce(parse_results(_RECORD_SCHEMA), fallback_records)),
        )
    )


def unusable_pages(page_metadata: DataFrame) -> DataFrame:
    """Return the requests that did not yield a valid page, with their raw response bodies."""
    return page_metadata.filter(F.col("n_records").isNull()).select(
        "page_id", *DOWNLOAD_KEYS, "page_offset", "unusable_body"
    )


def audit_downloads(page_metadata: DataFrame, chained_pages: DataFrame) -> DataFrame:
    """Summarise each download's request and record counts, completion status and resume offset."""
    request_stats = page_metadata.groupBy(*DOWNLOAD_KEYS).agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("n_records").isNull()).alias("n_unusable"),
    )
    chain_stats = chained_pages.groupBy(*DOWNLOAD_KEYS).agg(
        F.count("*").alias("n_pages_used"),
        F.sum("n_records").alias("n_records"),
        F.max("announced_count").alias("announced_count"),
    )
    n_records = F.col("n_records")
    status = F.when(F.col("n_pages_used") == 0, "no_start").otherwise(
        classify_download_status(n_records, F.col("announced_count"))
    )
    return (
        request_stats.join(chain_stats, DOWNLOAD_KEYS, "left")
        .fillna(0, ["n_pages_used", "n_records"])
        .withColumn("status", status)
        .withColumn(
            "resume_offset",
            F.when(F.col("status").isin("short", "no_start"), n_records),
        )
    )


def classify_download_status(n_records: Column, announced_count: Column) -> Column:
    """Classify a started download by comparing its record count with the announced count."""
    return (
        F.when(announced_count.isNull(), "no_count")
        .when(n_records < announced_count, "short")
        .when(n_records > announced_count, "over")
        .otherwise("complete")
    )


def _response_schema(record_type: DataType) -> DataType:
    return struct(count=LONG, results=ArrayType(record_type))
