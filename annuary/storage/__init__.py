"""Storage layer: warehouse tables, the audit log, exports, databases and scratch space."""
