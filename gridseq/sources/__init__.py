"""Readers for the service's tables, always with declared schemas."""

from gridseq.sources.tables import SCHEMAS, Tables, job

__all__ = ["SCHEMAS", "Tables", "job"]
