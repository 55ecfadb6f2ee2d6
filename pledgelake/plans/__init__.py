"""Jobs that modify the stored tables.

Common arguments:

    data      a folder of `<table>.parquet` exports, or a snapshot store
    out       the target store for the new snapshot; pass `data` to update a store in place.
              Defaults to a new folder under `spark.checkpoint.dir`.
    journal   the pending writes; defaults to `<data>/submissions.parquet`
    limit_lengths   for inserts and edits: apply the stricter schema's text length limits first

All jobs commit atomically across tables. Rejected writes are stored, with their reason, in the
snapshot's `quarantine/<step>` table. Jobs are idempotent: a rerun on the same input resumes where
it stopped, or only reports the previous outcomes if that run completed. Writes that any job has
already ingested into the store are skipped, regardless of their source file. A missing or
mistyped column in any input file, or an `out` that contains other tables, raises an error before
anything is written.
"""
