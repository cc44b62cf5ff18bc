"""Writers for output folders, warehouse tables and keyed tables that support upserts."""
