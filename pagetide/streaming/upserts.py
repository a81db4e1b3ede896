"""Upserts the output of a stateful stream into its result table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pagetide.sinks.merged_table import MergedTable
from pagetide.streaming.runner import MicroBatch, run_batches


def upsert_stream(
    updates: DataFrame,
    table: MergedTable,
    job_dir: str,
    every: str | None = None,
    after_batch: Callable[[DataFrame, int], object] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge each batch of updated rows into `table`, and return the table when the stream ends.

    `prepare` transforms each batch before it is written. `after_batch` receives the stored rows and
    the batch ID, and can be used to maintain downstream tables.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.has_batch(batch.number):
            # The batch is already stored, but Spark only commits state if the rows are evaluated.
            batch_df.write.format("noop").mode("append").save()
        stored_df = table.add(prepare(batch_df), batch.number)
        if after_batch:
            after_batch(stored_df, batch.number)

    run_batches(updates, job_dir, process_batch, every)
    return table.read()
