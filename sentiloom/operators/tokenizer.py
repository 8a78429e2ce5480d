"""A persistable pipeline stage that turns post text into terms."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from sentiloom.functions import text


class PostTokenizer(Transformer, HasInputCol, HasOutputCol,
                    DefaultParamsReadable, DefaultParamsWritable):
    """Cleans raw post text into terms: ``tokenize`` followed by stop-word removal.

    The stage is one column expression, so it runs in the JVM for batch and
    streaming DataFrames alike, and it saves and loads with the pipeline.
    """

    stopWords = Param(Params._dummy(), "stopWords",
                      "words removed after cleaning, compared ignoring case",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol: str = "content", outputCol: str = "terms",
                 stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="content", outputCol="terms")
        kwargs = self._input_kwargs
        if kwargs.get("stopWords") is None:
            kwargs["stopWords"] = text.default_stop_words()
        self._set(**kwargs)

    def getStopWords(self) -> list[str]:
        return self.getOrDefault(self.stopWords)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), text.terms(self.getInputCol(), self.getStopWords()))
