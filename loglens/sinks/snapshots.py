"""Publishing one table version per stream batch, idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.sources.snapshots import added_counts, covered_batches, covering_versions


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def publish_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` as the version of ``batch_id``; a replayed batch overwrites its own version only.

    Readers take the newest version with a ``_SUCCESS`` marker, so a
    half-written version is never read.  The batch id lives in the folder
    name (``batch_id=N``), so reading the whole folder yields a
    ``batch_id`` column; a ``batch_id`` column of ``df`` is not stored twice.
    """
    df.drop("batch_id").write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def publish_counts(counts: DataFrame, folder: str, batch_id: int, value: str) -> None:
    """Add one batch's counts to the totals published under ``folder``.

    A version holds the counts of its own batch only, and every few batches one
    holds those of the versions since the last such one too.  So a count is
    written once for each power of the number of batches, whatever the number
    of keys, and the totals are the sum of a few versions: read them with
    :func:`loglens.sources.snapshots.current_counts`.  A replayed batch writes
    the same version again.
    """
    earlier = covering_versions(batch_id - 1, covered_batches(batch_id) - 1)
    if earlier:
        rows = added_counts(counts.sparkSession, folder, earlier, counts.schema, value).unionByName(counts)
        counts = rows.groupBy(*(c for c in rows.columns if c != value)).agg(F.sum(value).alias(value))
    publish_batch(counts, folder, batch_id)
