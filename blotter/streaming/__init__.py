"""Structured Streaming versions of the loads and reports.

Records may arrive years late and must not be dropped, so no job uses a watermark. Spark's state store
is therefore used only for state bounded by the number of calendar periods. State that grows with the
record count is kept in Parquet tables, to which each micro-batch appends only its changes.
"""
