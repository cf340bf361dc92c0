"""Reader for a paginated JSON API that does not report its total page count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.feeds import to_ddl
from cabstand.functions.json_values import parse_records
from cabstand.operators.frames import with_column_evaluated_once, union_all
from cabstand.operators.spread import repartition_if_small
from cabstand.sources.datasets import PAGE_COLUMNS
from cabstand.storage.scratch import materialize

PAGE_PLACEHOLDER = "{page}"

_IS_EMPTY_PAGE_SQL = r"body RLIKE r'\A[ \t\n\r]*+\[[ \t\n\r]*+\][ \t\n\r]*+\z'"
_MAX_PAGES_PER_BATCH = 65_536


class IncompletePaginationError(Exception):
    """Raised when a source stops returning pages without a terminating empty page, so the data may be incomplete."""


def read_pages(
    spark: SparkSession,
    location: str,
    first_page: int = 1,
    last_page: int | None = None,
) -> DataFrame:
    """Read ``page_no`` and ``body`` from ``first_page`` through ``last_page``, stopping before the first empty array.

    ``location`` is either a URL with a ``{page}`` placeholder or a Parquet archive of the responses.
    """
    if PAGE_PLACEHOLDER in location:
        pages = fetch_pages(spark, location, first_page, last_page)
    else:
        pages = (
            spark.read.schema(to_ddl(PAGE_COLUMNS))
            .parquet(location)
            .filter(f"page_no >= {first_page:d}")
        )
        pages = (
            pages if last_page is None else pages.filter(f"page_no <= {last_page:d}")
        )
    first_empty_page = pages.filter(_IS_EMPTY_PAGE_SQL).agg(F.min("page_no")).first()[0]
    return (
        pages
        if first_empty_page is None
        else pages.filter(f"page_no < {first_empty_page}")
    )


def fetch_pages(
    spark: SparkSession,
    url: str,
    first_page: int = 1,
    last_page: int | None = None,
    connections: int = 8,
    first_wave: int = 64,
    patience: int = 10_000,
) -> DataFrame:
    """Fetch pages with ``connections`` parallel tasks until a batch contains an empty page or ``last_page``.

    The batch size starts at ``first_wave`` and doubles. Each batch is materialized before the next starts, so
    losing an executor repeats only its running tasks' requests. Pages that are not found are skipped. Other
    errors are retried and then fail the job. Without ``last_page``, ``IncompletePaginationError`` is raised if
    a batch ends with more than ``patience`` consecutive missing pages.
    """

    def fetch_partition(record_batches):
        import time
        from urllib.error import HTTPError
        from urllib.request import urlopen

        import pyarrow as pa

        def fetch_body(page: int, retries: int = 3) -> str | None:
            try:
                with urlopen(
                    url.replace(PAGE_PLACEHOLDER, str(page)), timeout=60
                ) as response:
                    return response.read().decode("utf-8", errors="replace")
            except OSError as error:
                file_not_found = isinstance(
                    getattr(error, "reason", None), FileNotFoundError
                )
                if file_not_found or (
                    isinstance(error, HTTPError) and error.code == 404
                ):
                    return None
                if not retries:
                    raise
                time.sleep(4 / retries)
                return fetch_body(page, retries - 1)

        for record_batch in record_batches:
            for page in record_batch.column(0).to_pylist():
                if (body := fetch_body(page)) is not None:
                    yield pa.record_batch({"page_no": [page], "body": [body]})

    batch_dfs = []
    start = first_page
    batch_size = first_wave
    last_found = first_page - 1
    while True:
        end = (
            start + batch_size - 1
            if last_page is None
            else min(start + batch_size - 1, last_page)
        )
        page_numbers = spark.range(start, end + 1, numPartitions=connections)
        batch_dfs.append(
            materialize(page_numbers.mapInArrow(fetch_partition, to_ddl(PAGE_COLUMNS)))
        )
        has_empty_page, last_found = (
            batch_dfs[-1]
            .selectExpr(
                f"bool_or({_IS_EMPTY_PAGE_SQL})", f"nvl(max(page_no), {last_found})"
            )
            .first()
        )
        if has_empty_page or end == last_page:
            return union_all(batch_dfs)
        if last_page is None and end - last_found > patience:
            raise IncompletePaginationError(
                f"no page from {last_found + 1} to {end} was found; name the last page to end there"
            )
        start = end + 1
        batch_size = min(2 * batch_size, _MAX_PAGES_PER_BATCH)


def parse_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with ``page_no``, a 1-based ``record_no`` and a ``fields`` map of variants.

    A body that is not a complete JSON array of objects produces no rows.
    """
    pages = repartition_if_small(pages, "page_no")
    return (
        with_column_evaluated_once(pages, "records", parse_records("body"))
        .filter("forall(records, record -> record IS NOT NULL)")
        .selectExpr("page_no", "posexplode(records) AS (place, fields)")
        .selectExpr("page_no", "bigint(place + 1) AS record_no", "fields")
    )
