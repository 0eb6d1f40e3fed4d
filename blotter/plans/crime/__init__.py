"""Reports on police incidents."""
