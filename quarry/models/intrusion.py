"""Intrusion classification: scaled connection features extended by k-means
distances, fed to a random forest that predicts the traffic label.

Two fitted stage sets are kept per configuration: the feature stages
(assembly, scaling, clustering distances) and the classifier stages (label
index, forest, label decoding). Both are stored under one folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler, VectorSlicer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists, report, spread
from .distance import ClusterDistanceFeatures

FEATURES = "cluster_features"


def feature_stages(train: DataFrame, numeric: Sequence[str], symbolic: Sequence[str] = (), k: int = 23, seed: int = 1) -> Pipeline:
    """Index and one-hot the symbolic columns, assemble with the numeric ones,
    scale by sample standard deviation without centring, and append squared
    distances to k centres plus the cluster.

    A symbolic column of n values gets n - 1 slots: its last value and values
    that ``train`` lacks are all zeros.
    """
    stages, assembled, joined = [], list(numeric), "raw_features"
    if symbolic:
        # One multi-column indexer and encoder: one pass over the data each.
        idx = [f"{c}_index" for c in symbolic]
        vec = [f"{c}_vec" for c in symbolic]
        indexer = StringIndexer(inputCols=list(symbolic), outputCols=idx, handleInvalid="keep").fit(train)
        # The indexer adds an index for unseen values, which is the one dropped here.
        stages += [indexer, OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True)]
        assembled.extend(vec)
        joined = "all_slots"
    stages.append(VectorAssembler(inputCols=assembled, outputCol=joined))
    if symbolic:
        kept, start = list(range(len(numeric))), len(numeric)
        for values in indexer.labelsArray:
            kept += range(start, start + len(values) - 1)
            start += len(values)
        stages.append(VectorSlicer(inputCol=joined, outputCol="raw_features", indices=kept))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="scaled_features", withMean=False, withStd=True))
    stages.append(ClusterDistanceFeatures(inputCol="scaled_features", outputCol=FEATURES, clusterCol="cluster", k=k, seed=seed))
    return Pipeline(stages=stages)


def fit_classifier(train: DataFrame, label: str = "label", trees: int = 10, seed: int = 1) -> PipelineModel:
    indexer = StringIndexer(inputCol=label, outputCol="label_index").fit(train)
    forest = RandomForestClassifier(
        featuresCol=FEATURES, labelCol="label_index", numTrees=trees, seed=seed,
    ).fit(indexer.transform(train))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return PipelineModel(stages=[indexer, forest, decoder])


class IntrusionModel:
    """Fitted feature and classifier stages, saved and loaded together."""

    def __init__(self, features: PipelineModel, classifier: PipelineModel):
        self.features = features
        self.classifier = classifier

    @classmethod
    def fit(cls, train: DataFrame, numeric, symbolic=(), k=23, trees=10, seed=1) -> "IntrusionModel":
        # Every estimator makes several passes; keep the training rows and the
        # derived features materialised while fitting, then release them.
        train = spread(train).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            feats = feature_stages(train, numeric, symbolic, k, seed).fit(train)
            derived = feats.transform(train).select("label", FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                clf = fit_classifier(derived, trees=trees, seed=seed)
            finally:
                derived.unpersist()
        finally:
            train.unpersist()
        return cls(feats, clf)

    def transform(self, df: DataFrame) -> DataFrame:
        # The label indexer is fitted on training labels only; scoring needs no label.
        forest, decoder = self.classifier.stages[1], self.classifier.stages[2]
        return decoder.transform(forest.transform(self.features.transform(df)))

    def save(self, path: str) -> None:
        self.features.write().overwrite().save(f"{path}/features")
        self.classifier.write().overwrite().save(f"{path}/classifier")

    @classmethod
    def load(cls, path: str) -> "IntrusionModel":
        return cls(PipelineModel.load(f"{path}/features"), PipelineModel.load(f"{path}/classifier"))

    @classmethod
    def load_or_fit(cls, path: str, train_fn, **fit_args) -> tuple["IntrusionModel", bool]:
        """Use the stored model at ``path``; fit, store and use one only when
        none is there; a damaged one is an error. Returns the model and whether
        it was fitted now."""
        if path_exists(SparkSession.active(), path):
            return cls.load(path), False
        model = cls.fit(train_fn(), **fit_args)
        model.save(path)
        return model, True


def test_error(scored: DataFrame, job: str, **extra) -> float:
    row = scored.selectExpr("avg(CAST(label = predicted_label AS DOUBLE)) AS acc").first()
    acc = float(row["acc"]) if row["acc"] is not None else None
    report(job, test_accuracy=acc, test_error=None if acc is None else 1.0 - acc, **extra)
    return acc
