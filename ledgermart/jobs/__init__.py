"""Warehouse jobs. All write to the run log, and those that modify warehouse tables are safe to rerun if interrupted."""
