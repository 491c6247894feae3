"""A PySpark data lake for financial records: ingest files, validate rows, publish a star schema."""

from assaylake.entities import Entity, Field
from assaylake.sources.lake import Lake, Run

__all__ = ["Entity", "Field", "Lake", "Run"]
