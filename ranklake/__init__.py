"""Ingest, clean and rank sports ranking data in a data lake with Apache Spark."""

from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.session import build_session
from ranklake.sources.lake import Lake

__all__ = ["STANDARD_TIERS", "Lake", "Tiers", "build_session"]
