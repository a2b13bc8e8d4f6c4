"""Generic set-based table-change operators."""

from claimsmith.operators.changes import (
    assign_ids, fill_missing, insert_missing, preview_changes, update_from,
    update_where,
)

__all__ = ["update_from", "update_where", "fill_missing", "insert_missing", "assign_ids",
           "preview_changes"]
