"""The sentiment model: hashed TF-IDF features and a linear SVM.

The model is a ``PipelineModel`` of four stages::

    PostTokenizer(content -> terms) -> HashingTF(terms -> tf)
    -> IDFModel(tf -> features) -> LinearSVCModel(features -> margin)

Scoring is a narrow, per-row transformation: no shuffle and no join, so it
runs inside any stage of a batch job or a micro-batch.  The margin ``w . x``
(no intercept) is the score; bands turn it into a sentiment.

``idf_scope`` chooses where the inverse document frequencies come from:

* ``"model"`` (default): the idf frozen at training time, so a post's score
  does not depend on which other posts are scored with it;
* ``"input"``: idf refitted on the rows being scored, which makes scores
  depend on their batch (a term present in every row weighs nothing and a
  one-row batch scores 0).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiloom.functions.bands import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, sentiment_band
from sentiloom.operators.features import NUM_FEATURES
from sentiloom.operators.tokenizer import PostTokenizer

# Training settings of the classifier: L2 penalty 0.01, 100 iterations, no
# intercept and no feature scaling.
REG_PARAM = 0.01
MAX_ITER = 100

_INTERNAL = ["terms", "tf", "features", "_raw"]


def build_pipeline(num_features: int = NUM_FEATURES, reg_param: float = REG_PARAM,
                   max_iter: int = MAX_ITER, content_col: str = "content",
                   label_col: str = "label", stop_words: list[str] | None = None) -> Pipeline:
    """The untrained pipeline; ``fit`` it on rows with ``content`` and a 0/1 ``label``."""
    return Pipeline(stages=[
        PostTokenizer(inputCol=content_col, outputCol="terms", stopWords=stop_words),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LinearSVC(featuresCol="features", labelCol=label_col, regParam=reg_param,
                  maxIter=max_iter, fitIntercept=False, standardization=False,
                  rawPredictionCol="_raw"),
    ])


def train(training_rows: DataFrame, label_col: str = "label", **kwargs) -> PipelineModel:
    """Fit the pipeline on labelled rows (``content``, ``label`` 0.0 / 1.0).

    The stages are fitted one after the other so that the term-count vectors
    are computed once and cached: the idf fit and every solver iteration then
    read them instead of cleaning the text again.
    """
    tok, htf, idf, svc = build_pipeline(label_col=label_col, **kwargs).getStages()
    tf = htf.transform(tok.transform(training_rows)).select(label_col, "tf").persist()
    try:
        idf_model = idf.fit(tf)
        svc_model = svc.fit(idf_model.transform(tf))
    finally:
        tf.unpersist()
    return PipelineModel(stages=[tok, htf, idf_model, svc_model])


def stages(model: PipelineModel) -> tuple[PostTokenizer, HashingTF, IDFModel, LinearSVCModel]:
    tok, htf, idf, svc = model.stages
    return tok, htf, idf, svc


def _without_internal(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.drop(*[c for c in _INTERNAL if c in df.columns and c not in keep])


def featurize(model: PipelineModel, rows: DataFrame, idf_scope: str = "model",
              idf_rows: DataFrame | None = None) -> DataFrame:
    """Add ``terms``, ``tf`` and ``features`` using the model's or the input's idf.

    With ``idf_scope="input"`` the idf is fitted on ``idf_rows`` (default: the
    rows themselves), for instance every delivered copy while scoring only
    distinct posts.  Without any row to fit on the result is empty.  Given
    ``terms`` are used instead of those of the text.
    """
    tok, htf, idf, _ = stages(model)

    def counted(df: DataFrame) -> DataFrame:
        return htf.transform(df if "terms" in df.columns else tok.transform(df))

    tf = counted(rows)
    if idf_scope == "model":
        return idf.transform(tf)
    if idf_scope == "input":
        fit_on = tf if idf_rows is None else counted(idf_rows)
        if fit_on.isEmpty():
            return idf.transform(tf.limit(0))
        return IDF(inputCol="tf", outputCol="features").fit(fit_on).transform(tf)
    raise ValueError("idf_scope must be 'model' or 'input'")


def score(model: PipelineModel, rows: DataFrame, idf_scope: str = "model",
          score_col: str = "score", keep: list[str] | None = None,
          idf_rows: DataFrame | None = None) -> DataFrame:
    """Add the raw margin ``w . x`` as ``score_col``; the other columns pass unchanged.

    With ``idf_scope="input"`` the idf is fitted on ``rows`` first (an eager job).
    """
    _, _, _, svc = stages(model)
    svc = svc.copy().setRawPredictionCol("_raw").setPredictionCol("")
    feats = featurize(model, rows, idf_scope, idf_rows)
    out = svc.transform(feats).withColumn(score_col, vector_to_array("_raw").getItem(1))
    return _without_internal(out, keep or [])


def classify(model: PipelineModel, rows: DataFrame, idf_scope: str = "model",
             positive: float = POSITIVE_THRESHOLD, negative: float = NEGATIVE_THRESHOLD) -> DataFrame:
    """Score and band: adds ``score`` and ``sentiment``."""
    return score(model, rows, idf_scope).withColumn(
        "sentiment", sentiment_band("score", positive, negative))


def save(model: PipelineModel, path: str) -> None:
    """Save the model to a new folder (an existing folder is an error, never replaced)."""
    model.write().save(path)


def load(path: str, session: SparkSession | None = None) -> PipelineModel:
    """Load a saved model, in ``session`` if given, else in the active one."""
    reader = PipelineModel.read()
    return (reader.session(session) if session else reader).load(path)


def weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Non-zero weights in long form: ``bucket int, weight double``.

    The coefficients live in the model on the driver and have at most
    ``numFeatures`` entries, so this table is bounded by the feature width.
    """
    return export_long(spark, model).where(F.col("weight") != 0).select("bucket", "weight")


EXPORT_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("df", T.LongType()),
    T.StructField("idf", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("m_rows", T.LongType()),
])


def export_long(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The model as a long table: one row per bucket seen in training.

    Columns ``bucket, df, idf, weight, m_rows``; buckets never seen in training
    have weight 0 and are not listed.  Bounded by the feature width (2^18 rows).
    """
    _, _, idf, svc = stages(model)
    doc_freq = np.asarray(idf.docFreq, dtype=np.int64)
    idf_vec = idf.idf.toArray()
    coef = svc.coefficients.toArray()
    seen = np.nonzero(doc_freq > 0)[0]
    table = pa.table({
        "bucket": pa.array(seen.astype(np.int32)),
        "df": pa.array(doc_freq[seen]),
        "idf": pa.array(idf_vec[seen]),
        "weight": pa.array(coef[seen]),
        "m_rows": pa.array(np.full(len(seen), int(idf.numDocs), dtype=np.int64)),
    })
    return spark.createDataFrame(table, schema=EXPORT_SCHEMA)
