"""A fitted churn bundle: everything training learned.  It is saved as one ``PipelineModel``, so that scoring a
later cohort applies exactly the same fills, vocabulary, scaling, segment centres and model, and fits nothing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.ml.models import with_probability
from cohortflow.ml.stages import FillMissing, IndicatorColumns, RangeScaling, SegmentIndicators
from cohortflow.operators import encoding as E


@dataclass
class ChurnBundle:
    fill_category: str
    category_columns: list
    vocabulary: dict
    ranges: dict
    segment_columns: list
    centres: list
    feature_list: list
    label: str = "y"
    segments: int = 0  # indicator columns, also where fewer centres were found
    model: object = None

    def check(self) -> None:
        if self.label in self.feature_list:
            raise ValueError(f"the label {self.label!r} is in the feature list")

    def encoding(self) -> list:
        """The stages that turn feature rows into the model's columns."""
        return [FillMissing(columns=self.category_columns, category=self.fill_category),
                IndicatorColumns(vocabulary=self.vocabulary), RangeScaling(ranges=self.ranges),
                SegmentIndicators(columns=self.segment_columns, centres=self.centres,
                                  count=max(self.segments, len(self.centres)))]

    def pipeline(self) -> PipelineModel:
        vector = VectorAssembler(inputCols=self.feature_list, outputCol="features")
        return PipelineModel([*self.encoding(), vector, self.model])

    def features(self, rows: DataFrame, keep: tuple[str, ...] | list[str] = KEY) -> DataFrame:
        """Feature rows -> ``keep`` plus the model's columns."""
        return E.align_columns(PipelineModel(self.encoding()).transform(rows), self.feature_list, keep=list(keep))

    def save(self, path: str) -> None:
        self.check()
        self.pipeline().write().overwrite().save(path)


def score(pipeline: PipelineModel, rows: DataFrame, keep: tuple[str, ...] | list[str] = KEY) -> DataFrame:
    """``keep``, probability of class 1 and the predicted class for feature rows."""
    pred = with_probability(pipeline.transform(rows))
    return pred.select(*keep, F.col("p1").alias("probability"), "prediction")
