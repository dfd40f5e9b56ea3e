"""Idempotent append helpers for jobs that may be rerun or resumed."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from logwarden.operators.joins import size_aware_anti_join
from logwarden.operators.sizing import total_bytes
from logwarden.sinks.files import sink_access_log
from logwarden.storage.scratch import materialize_and_measure
from logwarden.storage.tables import MicroBatch, Table


def filter_new_rows(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    clustered_by: str,
    repeats_keys: bool = False,
) -> DataFrame:
    """Return rows whose keys are not in the table. ``df`` is materialized first, unless the table has no loads yet.

    Rows with equal keys must have the same partition and value of ``clustered_by``, a numeric column that
    tends to increase across loads. The scan is pruned to the incoming rows' partitions and to the files that
    overlap their ``clustered_by`` range, so a late-arriving row only adds a scan of its own day, not the days
    in between. Set ``repeats_keys`` if the table has many rows per key, to deduplicate keys before the anti join.
    """
    if not table.next_load():
        return df
    cluster_col = col(clustered_by)
    df, (min_value, max_value, partitions, n_bytes) = materialize_and_measure(
        df,
        F.min(cluster_col),
        F.max(cluster_col),
        collect_set(table.partition()),
        total_bytes(df),
    )
    pruned_df = table.read(partitions).filter(
        cluster_col.between(lit(min_value), lit(max_value)) | cluster_col.isNull()
    )
    existing_keys_df = pruned_df.select(*keys)
    return size_aware_anti_join(
        df, existing_keys_df.distinct() if repeats_keys else existing_keys_df, n_bytes
    )


def append_new_rows(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    clustered_by: str,
    cycle: MicroBatch | None = None,
) -> DataFrame:
    """Append and return the rows selected by ``filter_new_rows``. ``df`` is evaluated only once."""
    if not (cycle and table.has(cycle)):
        df = filter_new_rows(table, df, keys, clustered_by)
    return table.append(df, cycle)


def export_load(table: Table, load_id: int, column: str, log_dir: str) -> None:
    """Export one column of a table load to a log directory, skipping empty or already exported loads.

    File names include a hash of the table location, so multiple jobs can write to the same directory.
    """
    writer_id = uuid.uuid5(uuid.NAMESPACE_URL, table.folder.uri).hex[:12]
    sink_access_log(
        table.read_load(load_id).select(col(column).alias("line")),
        log_dir,
        f"{writer_id}-load-{load_id}",
    )
