"""Reports and models on fire calls and unit responses."""
