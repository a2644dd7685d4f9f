"""Classify points into tiers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when


@dataclass(frozen=True)
class Tiers:
    """Tier labels and their inclusive lower bounds. All other points, including nulls, default to `lowest`."""

    bounds: Mapping[str, float]
    lowest: str

    def __post_init__(self) -> None:
        if self.lowest in self.bounds or len(set(self.bounds.values())) != len(
            self.bounds
        ):
            raise ValueError("every tier needs a label and a lower bound of its own")

    @property
    def labels(self) -> list[str]:
        """All labels, highest tier first."""
        return [*sorted(self.bounds, key=self.bounds.get, reverse=True), self.lowest]

    def label(self, points: Column) -> Column:
        """Return the label of the highest tier that `points` qualifies for."""
        return self._choose(points, self.labels)

    def position(self, points: Column) -> Column:
        """Return the index in `labels` of the tier for `points`."""
        return self._choose(points, list(range(len(self.labels))))

    def label_at(self, position: Column) -> Column:
        """Return the label for a tier index produced by `position`."""
        return get(lit(self.labels), position)

    def next_bound(self, points: Column) -> Column:
        """Return the lower bound of the next higher tier, or null for the highest tier."""
        return self._choose(
            points, [None, *(float(self.bounds[label]) for label in self.labels[:-1])]
        )

    def _choose(self, points: Column, values: list) -> Column:
        case_expr = lit(values[-1])
        for label, value in reversed(list(zip(self.labels[:-1], values))):
            case_expr = when(points >= self.bounds[label], value).otherwise(case_expr)
        return case_expr


# Tiers used by the national ranking.
STANDARD_TIERS = Tiers({"Platino": 10000, "Oro": 1000, "Plata": 100}, lowest="Bronce")
