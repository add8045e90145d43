"""Table sinks: Parquet and CSV outputs that a rerun replaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Comma-separated files with a header; inner quotes doubled, blanks and line breaks kept, missing values empty.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                sort_by: Sequence[str] = (), partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to ``path``, replacing earlier output.

    ``sort_by`` orders rows within each written file (the series order) without
    a global sort; ``partition_by`` lays the table out in folders by key.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_FORMAT).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files in :data:`CSV_FORMAT` with the stated column types, none guessed.

    Empty fields are NULL. A header that differs from ``schema``, or a value of
    another type, is an error. Texts may hold line breaks, so a file is read by
    one task: export large tables as many files.
    """
    return (spark.read.options(**CSV_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST")
            .schema(schema).csv(path))


def write_split(df: DataFrame, out_dir: str, role_col: str = "role",
                sort_by: Sequence[str] = ()) -> dict[str, str]:
    """Write the 'train' and 'test' rows of ``df`` as two tables under ``out_dir``.

    The input is persisted while both writes run, so it is computed once.
    """
    cached = df.persist()
    try:
        paths = {}
        for role in ("train", "test"):
            path = f"{out_dir}/{role}"
            write_table(cached.where(cached[role_col] == role), path, sort_by=sort_by)
            paths[role] = path
    finally:
        cached.unpersist()
    return paths
