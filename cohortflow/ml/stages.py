"""The encoding of first-day features as pipeline stages.

Each stage changes one row at a time by what fitting found, replaces or adds its own columns and passes all
others through.  What was found is plain JSON and is saved with the stage, so a ``PipelineModel`` made of these
stages and a model is saved and loaded as one object.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from cohortflow.operators import cleaning as K
from cohortflow.operators import encoding as E
from cohortflow.operators import segments as G


class FittedStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A stage with its fitted values in one parameter."""

    fitted = Param(Params._dummy(), "fitted", "values found by fitting, by name")

    def __init__(self, **fitted):
        super().__init__()
        self._set(fitted=fitted)

    def value(self, name: str):
        return self.getOrDefault(self.fitted)[name]


class FillMissing(FittedStage):
    """``columns`` (categories) get ``category`` for null, numbers 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return K.fill_defaults(df, self.value("columns"), self.value("category"))


class IndicatorColumns(FittedStage):
    """The columns of ``vocabulary`` become one indicator for each of their levels."""

    def _transform(self, df: DataFrame) -> DataFrame:
        vocabulary = self.value("vocabulary")
        return E.one_hot(df, vocabulary, keep=[c for c in df.columns if c not in vocabulary])


class RangeScaling(FittedStage):
    """Columns scaled by their ``ranges``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return E.minmax_apply(df, self.value("ranges"))


class SegmentIndicators(FittedStage):
    """``count`` indicators of the nearest of ``centres``, measured over ``columns``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        found = G.assign_segments(df, self.value("columns"), self.value("centres"), "segment")
        return G.segment_indicators(found, "segment", self.value("count"))
