"""Structured Streaming jobs that update tables incrementally as files arrive.

Writes can arrive weeks late and must still be processed, so there are no watermarks. To avoid
unbounded state on the executors, each job keeps its state in snapshot store tables, merges each
micro-batch into only the affected keys, and commits the batch ID atomically with the tables.
Results are independent of arrival order, batch boundaries, duplicate deliveries and restarts.

Common arguments:

    data              directory containing the static tables
    out               the job's snapshot store; pass the same one again to resume
    source            directory of incoming Parquet files; defaults to the table in `data`
    files_per_batch   maximum files per micro-batch; defaults to all available files

Each call processes the available files and returns the resulting table.
"""
