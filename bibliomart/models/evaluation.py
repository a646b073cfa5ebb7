"""Helpers for the train/test split and for publishing predictions with their evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliomart.sources.tables import open_output_store

log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Flag about 20% of works as held out, using the last digit of the id so that the split is deterministic."""
    return F.col("work_id").endswith("0") | F.col("work_id").endswith("5")


def publish_predictions(
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    destination: str | None,
) -> DataFrame:
    """Publish ``predictions`` as the table ``name`` and return it.

    ``evaluate`` aggregates the predictions into one row of metrics, which is logged and committed with the table
    as ``progress[name]``.
    """
    transaction = open_output_store(predictions.sparkSession, destination).begin()
    transaction.put(name, predictions)
    metrics = evaluate(transaction.preview()[name]).first().asDict()
    log.info("%s: %s", name, metrics)
    return transaction.publish({name: metrics})[name]
