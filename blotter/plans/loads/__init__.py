"""Jobs that sync the store with its sources and move its data."""
