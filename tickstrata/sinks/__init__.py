"""Output sinks: warehouse tables and views, updatable tables, control files and scratch storage."""
