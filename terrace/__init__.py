"""Terrace: a layered Parquet lake (landing, bronze, silver, gold) built with PySpark."""

from terrace.session import build_session
from terrace.sources.extracts import Extracts, WritableCopy
from terrace.sources.lake import Lake

__all__ = ["Extracts", "Lake", "WritableCopy", "build_session"]
