"""The load log: one row per delivered file, written when its load starts and again when it ends.

The log is append-only. A batch's latest entry gives its current status, so the log also determines
whether a delivery is new, a correction, or already loaded.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import literal
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.plans.steps import PENDING
from funnelhouse.sources.store import Store

LOAD_LOG = "load_log"
_ENTRY_COLUMN = "entry_no"


class UnfinishedLoad(RuntimeError):
    """A load was interrupted, leaving the staging tables inconsistent until it is rerun."""


@dataclass(frozen=True)
class LoadLog:
    """Reads and appends to a store's load log."""

    store: Store

    def add(self, files: DataFrame) -> DataFrame:
        """Record the status of one batch's files and return the rows as written."""
        entry_no = max(self.store.parts(LOAD_LOG, _ENTRY_COLUMN), default=0) + 1
        log_rows = derive(files, loaded_by="current_user()")
        return self.store.replace_part(LOAD_LOG, _ENTRY_COLUMN, entry_no, log_rows)

    def current(self) -> DataFrame | None:
        """Return the latest entry for each batch, or None if the log is empty."""
        entry_numbers = self.store.parts(LOAD_LOG, _ENTRY_COLUMN)
        if not entry_numbers:
            return None
        log = self.store.read_parts(LOAD_LOG, _ENTRY_COLUMN, entry_numbers)
        latest = summarise(
            log, ["batch_id"], **{_ENTRY_COLUMN: f"max({_ENTRY_COLUMN})"}
        )
        return log.join(latest, _ENTRY_COLUMN, "left_semi")

    def require_finished(self, but: int | None = None) -> None:
        """Raise `UnfinishedLoad` if any batch other than `but` is still pending."""
        log = self.current()
        is_pending = f"load_status = '{PENDING}' AND NOT (batch_id <=> {literal(but)})"
        if log is not None and (pending := log.filter(is_pending).first()):
            raise UnfinishedLoad(f"load batch {pending.batch_id} again before going on")

    def not_loaded_before(
        self, files: DataFrame, table: str, batch_id: int
    ) -> DataFrame:
        """Exclude files another batch already loaded into `table`, matched on path and checksum."""
        log = self.current()
        if log is None:
            return files
        loaded_files = log.filter(
            f"table_name = '{table}' AND batch_id <> {batch_id} AND rows_loaded + rows_rejected > 0"
        )
        return files.join(loaded_files, ["source_file", "checksum"], "left_anti")

    def earlier_batch(
        self, files: DataFrame, delivery_id: int, loaded_at: datetime
    ) -> tuple[int, bool] | None:
        """Return (batch_id, is_loaded) for the existing batch matching a delivery, or None.

        Identical content always maps to the same batch. A delivery with the same `loaded_at`
        corrects an existing batch only if it resends all of that batch's readable files; otherwise
        the overwrite would lose their rows.
        """
        log = self.current()
        if log is None:
            return None
        if existing := log.filter(f"delivery_id = {delivery_id}").first():
            return existing.batch_id, existing.load_status != PENDING
        resent = files.selectExpr("source_file", "true AS is_resent")
        candidates = log.filter(f"loaded_at = {literal(loaded_at)}").join(
            resent, "source_file", "left"
        )
        missing_count = "count_if(error_message IS NULL AND is_resent IS NULL)"
        batches = summarise(candidates, ["batch_id"], left_out=missing_count).filter(
            "left_out = 0"
        )
        batch_id = batches.selectExpr("max(batch_id)").first()[0]
        return None if batch_id is None else (batch_id, False)
