"""Discovery of a service's monthly files by file name.

A monthly file is named ``{service}_tripdata_{yyyy-MM}.csv``, ``.csv.gz`` or ``.parquet``. A month too large
for one file may be a folder with that name, optionally prefixed with ``filename=``, containing Spark part
files. In that case, every CSV part file starts with the header.
"""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from cabstand.storage.files import FileSystem

# Options for reading these files with Spark's built-in CSV reader.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``yyyy-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"there is no month {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> Month:
        if not re.fullmatch(r"\d{4}-\d\d", text):
            raise ValueError(f"a month is written yyyy-MM, not {text!r}")
        return cls(int(text[:4]), int(text[5:]))

    @property
    def days(self) -> tuple[date, date]:
        """The first and last day of the month."""
        first_day = date(self.year, self.month, 1)
        return first_day, first_day.replace(
            day=calendar.monthrange(self.year, self.month)[1]
        )


def month_range(start_month: str, end_month: str | None = None) -> list[Month]:
    """Return the months from ``start_month`` to ``end_month`` inclusive. ``end_month`` defaults to ``start_month``."""
    start = Month.parse(start_month)
    end = Month.parse(end_month or start_month)
    if end < start:
        raise ValueError(f"{end} lies before {start}")
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [Month(index // 12, index % 12 + 1) for index in month_indices]


def build_file_name(service: str, month: Month | str, extension: str = "csv") -> str:
    """Return the name of a monthly file, without the ``.gz`` suffix."""
    return f"{service}_tripdata_{month}.{extension}"


def build_file_name_pattern(service: str, extension: str = "csv") -> str:
    """Return a regex matching a service's file names, with the month as its only capture group."""
    return rf"{service}_tripdata_(\d{{4}}-(?:0[1-9]|1[0-2]))\.{extension}"


def build_source_file_pattern(service: str, extension: str = "csv") -> str:
    """Extend ``build_file_name_pattern`` to allow an optional ``filename=`` prefix and ``.gz`` suffix."""
    return rf"(?:filename=)?{build_file_name_pattern(service, extension)}(?:\.gz)?"


def find_files(
    spark: SparkSession,
    folder: str,
    service: str,
    months: list[Month] | None = None,
    extension: str = "csv",
) -> dict[Month, str]:
    """Return a service's file paths keyed and sorted by month, limited to ``months`` if given. Missing months are omitted."""
    pattern = re.compile(build_source_file_pattern(service, extension))
    paths_by_month: dict[Month, str] = {}
    for match in filter(
        None, map(pattern.fullmatch, FileSystem(spark, folder).names(folder))
    ):
        month = Month.parse(match[1])
        if months is not None and month not in months:
            continue
        if month in paths_by_month:
            raise ValueError(f"{folder} holds more than one {service} file for {month}")
        paths_by_month[month] = f"{folder.rstrip('/')}/{match[0]}"
    return dict(sorted(paths_by_month.items()))


def source_file_name() -> Column:
    """Return a column with the name of each row's monthly source file, without the folder or ``.gz`` suffix."""
    parent_name_sql = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    return expr(f"""
        replace(CASE WHEN contains(_metadata.file_name, '_tripdata_') THEN _metadata.file_name
                ELSE substring_index({parent_name_sql}, '=', -1) END, '.gz', '')""")
