"""``pyspark.ml`` Estimator / Model for binary spreading with a stored hyperedge score table.

``fit`` runs ``layers - 1`` layers over prepared rows and keeps one score per
hyperedge (the mean of the last node values over its rows); ``alpha`` blends
each of those layers but not the final hyperedge step. ``transform`` scores any
incidence rows, including nodes that were not there at fit time, as the mean of
the scores of their hyperedges that the model knows.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hyperspread.operators.binary import VALUE, SpreadingState, edge_scores
from hyperspread.operators.skew import HotKeys, join_splitting_hot
from hyperspread.schema import EDGE, EDGE_PROP, NODE, PROP, require_columns
from hyperspread.session import cut_lineage


class _AveragerParams(Params):
    layers = Param(Params._dummy(), "layers", "number of layers (>= 1)", typeConverter=TypeConverters.toInt)
    alpha = Param(Params._dummy(), "alpha", "share of the hyperedge mean in each blended layer", typeConverter=TypeConverters.toFloat)

    def getLayers(self) -> int:
        return self.getOrDefault(self.layers)

    def getAlpha(self) -> float:
        return self.getOrDefault(self.alpha)


class HypergraphAverager(Estimator, _AveragerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a hyperedge score table from prepared rows ``nodeId, edgeId, nodeProperty``."""

    def __init__(self, layers: int = 1, alpha: float = 1.0):
        super().__init__()
        self._setDefault(layers=1, alpha=1.0)
        self._set(layers=layers, alpha=alpha)

    def _fit(self, dataset: DataFrame) -> "HypergraphAveragerModel":
        require_columns(dataset, NODE, EDGE, PROP, what="prepared rows")
        layers, alpha = self.getLayers(), self.getAlpha()
        if layers < 1:
            raise ValueError("layers must be at least 1")
        if layers == 1:
            scores = edge_scores(dataset).select(EDGE, EDGE_PROP)
        else:
            state = SpreadingState(dataset)
            values = state.start
            for _ in range(layers - 1):
                values = cut_lineage(state.layer(values, alpha))
            rows = state.rows.join(values, NODE)
            scores = rows.groupBy(EDGE).agg(F.avg(VALUE).alias(EDGE_PROP))
        model = HypergraphAveragerModel(scores)
        model._set(layers=layers, alpha=alpha)
        return self._copyValues(model)


class HypergraphAveragerModel(Model, _AveragerParams, MLReadable, MLWritable):
    """Holds ``edgeId, edgeProperty``; ``transform(incidence)`` gives ``nodeId, prediction``.

    ``hot`` may name the largest hyperedges of the rows to score, so that no task joins one of them alone.
    """

    def __init__(self, edge_scores: DataFrame | None = None):
        super().__init__()
        self._setDefault(layers=1, alpha=1.0)
        self.edge_scores = edge_scores
        self.hot: HotKeys | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, NODE, EDGE, what="incidence")
        joined = join_splitting_hot(dataset.select(NODE, EDGE), self.edge_scores, EDGE, self.hot, spread_by=NODE)
        return joined.groupBy(NODE).agg(F.avg(EDGE_PROP).alias("prediction"))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: HypergraphAveragerModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.edge_scores.write.mode("overwrite").parquet(f"{path}/data")


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> HypergraphAveragerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.cls(self.sparkSession.read.parquet(f"{path}/data"))
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
