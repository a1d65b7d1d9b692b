"""Streaming model scoring for service orders."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.ml.forest import Forest, predict
from forecourt.plans.modeling.training import ensure_model
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import LIVE_ORDER_SCORES, ORDERS
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse
from forecourt.streaming.runner import run_available_now, build_checkpointed_writer


def build_scores_writer(
    orders: DataFrame, model: PipelineModel, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends each order's predicted total and residual.

    The query is stateless. Spark's file sink logs each batch's files, giving exactly-once output.
    """
    scores = predict(model, orders, "predicted_usd").select(
        "service_order_id",
        "total_usd",
        "predicted_usd",
        (F.col("total_usd") - F.col("predicted_usd")).alias("residual_usd"),
    )
    warehouse.prepare(LIVE_ORDER_SCORES, scores.schema)
    writer = build_checkpointed_writer(scores, warehouse, LIVE_ORDER_SCORES)
    return writer.format("parquet").option(
        "path", warehouse.folder_of(LIVE_ORDER_SCORES).path
    )


def stream_score_service_orders(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    version: str = "v1",
    files_per_batch: int | None = None,
    forest: Forest = Forest(),
    feed: str | None = None,
) -> DataFrame:
    """Score newly arrived orders with the saved model, training it first if it is missing."""
    orders = Inputs(spark, feed or source).stream(ORDERS, files_per_batch)
    inputs = Inputs(spark, source)
    warehouse = open_warehouse(spark, target)
    model = ensure_model(inputs, warehouse, version, forest).load()
    run_available_now(build_scores_writer(orders, model, warehouse))
    warehouse.refresh(LIVE_ORDER_SCORES)
    return warehouse.read(LIVE_ORDER_SCORES)
