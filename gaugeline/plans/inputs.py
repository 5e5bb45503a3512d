"""Inputs of the meter jobs: the wide dimension and the raw readings."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import points as P
from gaugeline.operators.joins import BROADCAST_MAX_ROWS
from gaugeline.schemas import MEASURES
from gaugeline.sources.tables import read_readings, read_table


@dataclass
class MeterSources:
    """The wide meter dimension and the readings, NaN values read as null."""
    dimension: DataFrame
    readings: DataFrame
    _broadcast: bool | None = field(default=None, repr=False)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "MeterSources":
        dim = P.meter_dimension(read_table(spark, root, "meters"), read_table(spark, root, "wells"))
        return cls(dim, read_readings(spark, root))

    @property
    def point_map(self) -> DataFrame:
        return P.point_map(self.dimension)

    @property
    def broadcast(self) -> bool:
        """Whether the dimension-sized sides (point map, attributes) are broadcast.

        Decided once per job from the meter count: the point map has seven
        rows per meter, the attributes one.
        """
        if self._broadcast is None:
            limit = BROADCAST_MAX_ROWS // len(MEASURES)
            self._broadcast = self.dimension.limit(limit + 1).count() <= limit
        return self._broadcast
