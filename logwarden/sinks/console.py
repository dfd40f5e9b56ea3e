"""Console sink."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, struct, to_json

from logwarden.storage.scratch import scratch_folder, scratch_scope

_ROWS_PER_PAGE = 1_000


def print_rows(df: DataFrame, label: str) -> None:
    """Print each row as ``label`` followed by JSON, so control characters are escaped in the terminal.

    Executors write small files that the driver prints one at a time, so the output need not fit in memory.
    """
    with scratch_scope(df.sparkSession):
        temp_folder = scratch_folder(df.sparkSession, "pages")
        lines = df.select(concat(lit(f"{label} "), to_json(struct("*"))))
        lines.write.option("maxRecordsPerFile", _ROWS_PER_PAGE).text(
            temp_folder.path, compression="none"
        )
        for name in sorted(temp_folder.names()):
            if name.startswith("part-"):
                sys.stdout.write(temp_folder.read_text(name))
    sys.stdout.flush()
