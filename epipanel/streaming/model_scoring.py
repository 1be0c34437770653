"""Streaming inference on incoming panel weeks, using a saved weekly linear model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from epipanel.functions.calendar import epi_year_start
from epipanel.models.registry import load_models
from epipanel.plans.features import WEEKLY, ModelVariables, per_capita_features
from epipanel.plans.panel import panel_from_area_weeks
from epipanel.runtime import create_summary_df
from epipanel.sources.folder import Folder
from epipanel.streaming.inbox import FileStreamSource, read_checkpoint_id, start
from epipanel.study import DEFAULT_STUDY, Study

MODEL_NAME = "LM"

_SCHEMA = (
    "state string, week_end date, actual double, predicted double, residual double"
)


def start_model_scoring(
    spark: SparkSession,
    inbox: FileStreamSource,
    saved_models: str,
    output: str,
    interval: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> StreamingQuery:
    """Start a stream that appends a prediction and residual for each incoming week from the test year onward.

    Scoring is stateless and needs no shuffle, and the file sink's metadata log gives exactly-once output. Fails if
    the models were not trained on weekly data, or if ``output`` has predictions but no checkpoint.
    """
    if (
        Folder(spark, output).has("predictions")
        and read_checkpoint_id(spark, output) is None
    ):
        raise ValueError(
            f"{output} was filled by a stream with another checkpoint; restore it or start anew"
        )
    release = load_models(spark, saved_models, WEEKLY, [MODEL_NAME])
    model = release.models[MODEL_NAME]
    target = release.target
    area_weeks = inbox.stream(spark, "area_weeks").filter(
        col("week_end") >= epi_year_start(study.test_year)
    )
    features = per_capita_features(
        panel_from_area_weeks(area_weeks), ModelVariables(target, release.features)
    )
    predictions = model.predict(
        features.dropna(subset=["state", *model.features])
    ).selectExpr(
        "state",
        "week_end",
        f"{target} AS actual",
        "predicted",
        f"predicted - {target} AS residual",
    )
    return start(
        predictions.writeStream.format("parquet").option(
            "path", f"{output}/predictions"
        ),
        output,
        interval,
    )


def read_scored_weeks(spark: SparkSession, output: str) -> DataFrame:
    """Return the predictions from all committed batches."""
    if not Folder(spark, output).has("predictions"):
        return create_summary_df(spark, [], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(f"{output}/predictions")
