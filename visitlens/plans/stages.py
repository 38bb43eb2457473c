"""Custom Spark ML stages.

* ``DomainStage`` maps a visits column to its bag of domains with Column
  expressions only (no Python worker). It keeps every input column and adds
  only ``outputCol``; its settings are Params, so it saves and loads inside a
  ``PipelineModel``.
* ``StableVocabulary`` fits a stock ``CountVectorizerModel`` whose vocabulary
  ranks terms by count, ties by term, so the feature order never depends on
  partitioning. Only the capped vocabulary reaches the driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.domains import INVALID_TOKEN, visit_domains
from visitlens.operators.vocabulary import VOCAB_CAP, vocabulary_terms


class DomainStage(Transformer, HasInputCol, HasOutputCol,
                  DefaultParamsReadable, DefaultParamsWritable):
    """visits (array of {url, ...}) -> array of domains, order and nulls kept."""

    @keyword_only
    def __init__(self, inputCol: str = "visits", outputCol: str = "domains"):
        super().__init__()
        self._setDefault(inputCol="visits", outputCol="domains")
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol: str = "visits", outputCol: str = "domains"):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), visit_domains(self.getInputCol()))


def token_stage(input_col: str = "domains", output_col: str = "tokens") -> SQLTransformer:
    """Null domains become the invalid token and a null bag becomes empty.

    Kept inside the saved model so training and every scoring path agree.
    """
    return SQLTransformer(statement=(
        f"SELECT *, coalesce(transform(`{input_col}`, d -> coalesce(d, '{INVALID_TOKEN}')), "
        f"cast(array() as array<string>)) AS `{output_col}` FROM __THIS__"))


class StableVocabulary(Estimator, HasInputCol, HasOutputCol):
    """CountVectorizer fit with a deterministic vocabulary order."""

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "tokens", outputCol: str = "features",
                 vocabSize: int = VOCAB_CAP):
        super().__init__()
        self._setDefault(inputCol="tokens", outputCol="features", vocabSize=VOCAB_CAP)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        return self.from_counts(dataset.select(F.explode_outer(self.getInputCol()).alias("term"))
                                .where(F.col("term").isNotNull()).groupBy("term").count())

    def from_counts(self, counts: DataFrame) -> CountVectorizerModel:
        """The model of terms that were counted before, a table (term, count)."""
        terms = vocabulary_terms(counts, self.getOrDefault(self.vocabSize)) or [INVALID_TOKEN]
        return CountVectorizerModel.from_vocabulary(
            terms, inputCol=self.getInputCol(), outputCol=self.getOutputCol())
