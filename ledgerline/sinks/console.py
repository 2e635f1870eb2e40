"""Console output of decoded records, printed by the executors.

Every record is printed in full on one line, as JSON with nulls kept. Each
task prints its own partition, so nothing is collected to the driver; on a
cluster the lines land in the executors' standard output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def record_lines(rows: DataFrame) -> DataFrame:
    """One untruncated text line per record, every column kept."""
    return rows.select(
        F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"}).alias("line")
    )


def print_records(rows: DataFrame) -> None:
    """Print every record, untruncated, from the executors."""

    def emit(partition) -> None:
        out = sys.stdout
        for row in partition:
            out.write(row.line + "\n")
        out.flush()

    record_lines(rows).foreachPartition(emit)
