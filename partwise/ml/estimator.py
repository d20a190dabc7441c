"""The price model as a stage of ``pyspark.ml`` pipelines and cross-validation."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from partwise.ml.features import DEFAULT_FEATURES
from partwise.ml.network import NetworkSettings
from partwise.ml.price_model import PriceModel, train_price_model

#: Folder of the network's tables within a saved stage.
TABLES = "network"


class PriceEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the price network on categorical columns; the model adds ``prediction``.

    The defaults are those of ``train_price_model``.
    """

    features = Param(Params._dummy(), "features", "categorical columns to learn from", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "column with the price", TypeConverters.toString)
    layerWidths = Param(Params._dummy(), "layerWidths", "widths of the ReLU layers", TypeConverters.toListInt)
    epochs = Param(Params._dummy(), "epochs", "passes over the training rows", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "combinations of inputs in a step", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "step size of Adam", TypeConverters.toFloat)
    modelName = Param(Params._dummy(), "modelName", "name to store the model by", TypeConverters.toString)

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        usual = NetworkSettings()
        self._setDefault(features=list(DEFAULT_FEATURES), labelCol="part_price_label", layerWidths=usual.layer_widths,
                         epochs=usual.epochs, batchSize=usual.batch_size, learningRate=usual.learning_rate, modelName="part_price")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PriceTransformer:
        value = self.getOrDefault
        settings = NetworkSettings(layer_widths=value(self.layerWidths), epochs=value(self.epochs),
                                   batch_size=value(self.batchSize), learning_rate=value(self.learningRate))
        return PriceTransformer(train_price_model(dataset, value(self.modelName), value(self.features),
                                                  value(self.labelCol), settings))._resetUid(self.uid)


class PriceTransformer(Model, MLReadable, MLWritable):
    """A trained price model; ``network`` gives the scoring jobs' view of it."""

    def __init__(self, network: PriceModel):
        super().__init__()
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.network.transform(dataset)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: PriceTransformer):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, {"name": self.stage.network.name})
        self.stage.network.save(self.sparkSession, f"{path}/{TABLES}")


class _Reader(MLReader):
    def load(self, path: str) -> PriceTransformer:
        saved = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return PriceTransformer(PriceModel.load(self.sparkSession, f"{path}/{TABLES}", saved["name"]))._resetUid(saved["uid"])
