"""Reports that span police, fire and service records."""
