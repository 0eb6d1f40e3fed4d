"""Orchestration of the four weekly report jobs."""
