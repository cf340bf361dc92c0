"""Table and column comments stored in the schema, so they propagate to Parquet footers, temporary views and the catalog.

Spark stores column comments in column metadata, but keeps table comments only in the catalog and does not keep
them for temporary views. The table comment is therefore also stored in the first column's metadata.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

_TABLE_COMMENT_KEY = "table_comment"


def with_comments(
    df: DataFrame, table_comment: str, column_comments: Mapping[str, str]
) -> DataFrame:
    """Attach a table comment and a comment for every column as schema metadata."""
    metadata = {name: {"comment": column_comments[name]} for name in df.columns}
    metadata[df.columns[0]][_TABLE_COMMENT_KEY] = table_comment
    return df.select(
        *(
            col(name).alias(name, metadata=column_metadata)
            for name, column_metadata in metadata.items()
        )
    )


def get_table_comment(schema: StructType) -> str:
    """Return the table comment set by ``with_comments``, or an empty string if there is none."""
    return schema[0].metadata.get(_TABLE_COMMENT_KEY, "")
