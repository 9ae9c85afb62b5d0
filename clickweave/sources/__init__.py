"""Readers for the raw tables, always with an explicit schema."""

from clickweave.sources.tables import (
    analysis_tasks,
    read_table,
    site_users,
    table_path,
    visit_actions,
)

__all__ = ["analysis_tasks", "read_table", "site_users", "table_path", "visit_actions"]
