"""A pipeline stage that extends a vector with its squared distances to
k-means centres and the index of the nearest centre.

The estimator fits k-means; the model keeps the centres as a list-valued
parameter, so it saves and loads with the rest of a pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from ..functions.vectors import argmin, squared_distances_batched


class _DistanceParams(HasInputCol, HasOutputCol):
    clusterCol = Param(Params._dummy(), "clusterCol", "nearest centre column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(clusterCol="cluster")


class ClusterDistanceModel(Model, _DistanceParams, DefaultParamsReadable, DefaultParamsWritable):
    centres = Param(Params._dummy(), "centres", "cluster centres, one list per centre", TypeConverters.toList)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, clusterCol=None, centres=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getCentres(self) -> list[list[float]]:
        return [list(map(float, c)) for c in self.getOrDefault(self.centres)]

    def _transform(self, dataset):
        with_x = dataset.withColumn("_x", vector_to_array(F.col(self.getInputCol())))
        with_d = with_x.withColumn("_d", squared_distances_batched("_x", self.getCentres()))
        cluster = argmin("_d")
        out = with_d.withColumn(self.getOrDefault(self.clusterCol), cluster).withColumn(
            self.getOutputCol(),
            array_to_vector(F.concat(F.col("_x"), F.col("_d"), F.array(cluster.cast("double")))),
        )
        return out.drop("_x", "_d")


class ClusterDistanceFeatures(Estimator, _DistanceParams, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    k = Param(Params._dummy(), "k", "number of clusters", TypeConverters.toInt)
    maxIter = Param(Params._dummy(), "maxIter", "k-means iterations", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, clusterCol=None, k=23, seed=1, maxIter=20):
        super().__init__()
        self._setDefault(k=23, maxIter=20)
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        km = KMeans(
            k=self.getOrDefault(self.k), seed=self.getOrDefault(self.seed),
            maxIter=self.getOrDefault(self.maxIter), featuresCol=self.getInputCol(),
        ).fit(dataset.select(self.getInputCol()))
        centres = [[float(v) for v in c] for c in km.clusterCenters()]
        return ClusterDistanceModel(
            inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
            clusterCol=self.getOrDefault(self.clusterCol), centres=centres,
        )
