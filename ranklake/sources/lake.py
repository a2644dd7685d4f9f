"""Folder layout of the data lake."""

from dataclasses import dataclass

LANDING = "landing"
RAW = "raw"
ERRORS = "errors"
PROCESSED = "processed"

RAW_TABLE = "raw"
TIER_TABLE = "points_category"
TEAM_TABLE = "team_aggregation"


@dataclass(frozen=True)
class Lake:
    """A data lake's root folder and catalog database.

    landing/                      stream records (Parquet)
    raw/processing_date=<day>/    transformed records (JSON lines)
    errors/error_type=<reason>/   failed records, payload unchanged (JSON lines)
    processed/<dataset>/          batch job output (partitioned Parquet)
    tables/<name>/                snapshot tables that stay readable during overwrites
    _progress/<job>/              checkpoint state for resuming each job
    """

    root: str
    database: str = "ranklake"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self.path(LANDING)

    @property
    def raw(self) -> str:
        return self.path(RAW)

    @property
    def errors(self) -> str:
        return self.path(ERRORS)

    @property
    def processed(self) -> str:
        return self.path(PROCESSED)

    def dataset(self, name: str) -> str:
        return self.path(PROCESSED, name)

    def table(self, name: str) -> str:
        return self.path("tables", name)

    def progress(self, job: str) -> str:
        return self.path("_progress", job)
