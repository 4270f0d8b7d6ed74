"""Linear regression of wine quality on eleven lab measurements (Spark ML)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table, run_dir

FEATURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
            "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
LABEL = "quality"


def complete_samples(spark: SparkSession, base: str) -> DataFrame:
    """Samples with every feature present; repeated rows each count."""
    samples = read_table(spark, base, "wine_samples")
    cond = None
    for c in FEATURES:
        cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
    return samples.where(cond)


def fit_quality_model(samples: DataFrame, max_iter: int = 100) -> PipelineModel:
    """Ordinary least squares: no regularisation, the normal-equation solver (one pass
    computing the Gram matrix in a distributed aggregate), coefficients in the features'
    own units."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, maxIter=max_iter, regParam=0.0,
                          elasticNetParam=0.0, solver="normal", standardization=False)
    return Pipeline(stages=[assembler, lr]).fit(samples)


def wine_quality_fit(spark: SparkSession, base: str, model_path: str | None = None, max_iter: int = 100) -> DataFrame:
    """Fits quality on the eleven features, saves the model to ``model_path`` and returns
    one row per term: each feature's coefficient, the intercept and the training RMSE."""
    model = fit_quality_model(complete_samples(spark, base), max_iter)
    model_path = model_path or f"{run_dir(spark, 'wine_quality_fit')}/model"
    model.write().overwrite().save(model_path)
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(FEATURES, lr.coefficients.toArray())]
    rows += [("intercept", float(lr.intercept)), ("rmse", float(lr.summary.rootMeanSquaredError))]
    return spark.createDataFrame(rows, "term string, value double")


def wine_quality_predict(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Scores every complete sample with the saved model (fitting and saving it first when
    no path is given)."""
    if model_path is None:
        model_path = f"{run_dir(spark, 'wine_quality_predict')}/model"
        wine_quality_fit(spark, base, model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(complete_samples(spark, base))
    return scored.select(*FEATURES, F.col(LABEL).cast("double"), F.col("prediction"))
