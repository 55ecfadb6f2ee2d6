"""Shared write-job logic: validate a batch, store outcomes, apply changes, commit idempotently."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.conditions import is_one_of
from pledgelake.functions.verdicts import IS_KEPT
from pledgelake.plans.ledger import record_applied, get_unapplied_writes
from pledgelake.schema import TABLES
from pledgelake.session import run_concurrently, new_scratch_folder
from pledgelake.sources import folders
from pledgelake.sources.files import Files
from pledgelake.sources.journal import (
    DELETE,
    INSERTS,
    REKEYS,
    SUBMISSIONS,
    UPDATES,
    JournalKind,
    pending,
    read_journal,
)
from pledgelake.sources.snapshots import Draft, Snapshot, SnapshotStore
from pledgelake.sources.tables import Changes, Tables, get_table_files, verify_schemas
from pledgelake.writes import deletes, inserts, lengths, rekeys, updates

log = logging.getLogger(__name__)


class StoreInUseError(ValueError):
    """Raised when a job would overwrite a store's tables and lose its earlier changes."""


@dataclass(frozen=True)
class Step:
    """The functions that select, validate and apply one type of journal write."""

    name: str
    select: Callable[[DataFrame], DataFrame]
    vet: Callable[[Tables, DataFrame], DataFrame]
    apply: Callable[[Tables, DataFrame], Changes]


def get_step(action: str, limit_lengths: bool = False) -> Step:
    """Return the step for a journal action, optionally with the stricter text length limits."""
    options = {}
    if action == "add_user":
        validate = inserts.vet_signups
        apply = inserts.apply_signups
    elif action == "add_project":
        validate = inserts.vet_launches
        apply = inserts.apply_launches
    elif action == DELETE:
        validate = deletes.vet_deletes
        apply = deletes.apply_deletes
    elif action in INSERTS:
        validate = inserts.vet_inserts
        apply = inserts.apply_inserts
        options = {"table": INSERTS[action].table}
    elif action in UPDATES:
        validate = updates.vet_updates
        apply = updates.apply_updates
        options = {"table": UPDATES[action].table}
    else:
        validate = rekeys.vet_rekeys
        apply = rekeys.apply_rekeys
        options = {"table": REKEYS[action].table, "new": REKEYS[action].columns[-1]}
    select = partial(
        lengths.pending_within_limits if limit_lengths else pending, action=action
    )
    return Step(action, select, partial(validate, **options), partial(apply, **options))


@dataclass(frozen=True)
class CommitResult:
    """Read access to the snapshot committed by a job."""

    spark: SparkSession
    snapshot: Snapshot

    def table(self, name: str) -> DataFrame:
        return self.snapshot.tables[name].read(self.spark)

    def outcomes(self, step_name: str) -> DataFrame:
        """Return every write in a step with its validation result."""
        return self.table(f"outcomes/{step_name}")


def commit_once(
    spark: SparkSession,
    job: str,
    data: str | None,
    out: str | None,
    update_draft: Callable[[Draft], None],
    batch_id: str | None = None,
    replace: bool = False,
) -> CommitResult:
    """Apply `update_draft` to the tables in `data` and commit them to `out` idempotently.

    A run is identified by its job, `batch_id` and input files. For a batch that updates a store
    in place, the run ID excludes the files: on a rerun they are its own output, and the batch
    must not be applied to them again. If `data` is None, the current snapshot is the input.

    Tables from another location overwrite those in `out` only if `replace` is set.
    """
    store = SnapshotStore(spark, out or new_scratch_folder(spark, job))
    current = store.current()
    in_place = data is None or store.folder == folders.qualify_path(spark, data)
    inputs = current.tables if data is None else get_table_files(spark, data)
    run_id_parts = [job, batch_id or ""]
    if out and not (batch_id and in_place):
        paths = (
            path for files in inputs.values() for path in files.paths + files.removed
        )
        run_id_parts += [folders.fingerprint(spark, path) for path in paths]
    run_id = f"{job}-{hashlib.sha256(repr(run_id_parts).encode()).hexdigest()[:16]}"
    if run_id in current.applied:
        log.info(
            "%s has already applied this input, in version %d",
            job,
            current.applied[run_id],
        )
        return CommitResult(spark, store.at(current.applied[run_id]))
    if current.version and not (in_place or replace):
        raise StoreInUseError(
            f"{out} already holds tables: pass it as the input too, or reset it with save_tables"
        )
    if data is not None:
        verify_schemas(spark, data, all_tables=replace)
    # Reset the applied runs when overwriting, as the new tables don't include those batches.
    base = Snapshot(current.version, inputs, current.applied if in_place else {})
    draft = Draft(store, base, run_id)
    update_draft(draft)
    return CommitResult(spark, draft.commit({run_id: draft.version}))


def commit_journal(
    spark: SparkSession,
    job: str,
    data: str,
    out: str | None,
    journal: str | None,
    apply_writes: Callable[[Draft, DataFrame], None],
    predicate: str = "true",
    settings: str = "",
    kind: JournalKind = SUBMISSIONS,
) -> CommitResult:
    """Apply the journal writes matching the SQL `predicate` and commit with `commit_once`.

    `apply_writes` receives only writes that no job has applied to the store yet. Without `out`,
    the store is temporary and can't be written to again, so applied writes are not recorded.
    """
    path = kind.path(data, journal)
    writes = read_journal(spark, data, journal, kind)

    def apply(draft: Draft) -> None:
        unapplied_writes = get_unapplied_writes(
            draft, kind.name, writes.where(predicate)
        )
        apply_writes(draft, unapplied_writes)
        if out:
            record_applied(draft, kind.name, job, unapplied_writes)

    return commit_once(
        spark, job, data, out, apply, folders.fingerprint(spark, path) + settings
    )


def commit_action(
    spark: SparkSession,
    action: str,
    data: str,
    out: str | None,
    journal: str | None,
    limit_lengths: bool = False,
) -> CommitResult:
    """Apply and commit the journal writes for a single action."""
    return commit_actions(spark, action, [action], data, out, journal, limit_lengths)


def commit_actions(
    spark: SparkSession,
    job: str,
    actions: Sequence[str],
    data: str,
    out: str | None,
    journal: str | None,
    limit_lengths: bool = False,
) -> CommitResult:
    """Apply and commit the writes for several actions, each validated against the stored tables."""
    apply_writes = partial(
        run_steps, steps=[get_step(action, limit_lengths) for action in actions]
    )
    predicate = action_filter(actions)
    return commit_journal(
        spark, job, data, out, journal, apply_writes, predicate, f"{limit_lengths=}"
    )


def action_filter(actions: Iterable[str]) -> str:
    return is_one_of("action", actions)


def run_steps(draft: Draft, journal: DataFrame, steps: Sequence[Step]) -> None:
    """Validate the steps concurrently against the draft's tables, then apply them in order."""
    initial_tables = Tables.drafted(draft)

    def validate_step(step: Step) -> tuple[Files, Files]:
        outcomes = step.vet(initial_tables, step.select(journal)).drop("too_long")
        return draft.write_split(f"outcomes/{step.name}", outcomes, IS_KEPT)

    for step, (accepted, rejected) in run_concurrently(
        draft.spark, validate_step, steps
    ).items():
        record_outcomes(draft, step.name, accepted, rejected)
        if accepted.paths:
            stage_changes(
                draft, step.apply(Tables.drafted(draft), accepted.read(draft.spark))
            )


def record_outcomes(
    draft: Draft, step_name: str, accepted: Files, rejected: Files
) -> None:
    """Register this run's outcomes in the snapshot and quarantine the rejected writes."""
    draft.replace(f"outcomes/{step_name}", accepted + rejected)
    draft.append(f"quarantine/{step_name}", rejected)


def stage_changes(draft: Draft, changes: Changes) -> None:
    for name, df in changes.replaced.items():
        draft.replace(name, df)
    patched = changes.patched
    removed = changes.removed
    spark = draft.spark
    run_concurrently(spark, lambda name: draft.patch(name, *patched[name]), patched)
    run_concurrently(spark, lambda name: draft.remove(name, removed[name]), removed)
    for name, df in changes.appended.items():
        draft.append(name, df)


def own_all_tables(draft: Draft) -> None:
    """Copy unchanged tables into the store so the snapshot is independent of its input."""
    for name in TABLES:
        draft.copy_in(name)
