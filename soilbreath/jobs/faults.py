"""Train the slot fault detection model and score new runs with the saved model."""

from pyspark.sql import DataFrame

from soilbreath.models import faults
from soilbreath.models.linear import LinearModel
from soilbreath.operators.schedule import SLOT_KEY
from soilbreath.plans import FeedPlan
from soilbreath.scale.scratch import materialize
from soilbreath.sources.stored_table import StoredTable


def train_and_score(
    feed: FeedPlan, slot_reviews: DataFrame, output_folder: str
) -> DataFrame:
    """Save `fault_model` and its held-out `fault_model_quality`; return every slot's score."""
    spark = slot_reviews.sparkSession
    slots = materialize(
        faults.with_folds(faults.slot_features(feed.marked), slot_reviews)
    )
    model = faults.train_fault_model(slots)
    model.save(StoredTable(spark, f"{output_folder}/fault_model"))
    scored = faults.score_slots(slots, model)
    metrics_table = StoredTable(spark, f"{output_folder}/fault_model_quality")
    metrics_table.replace_all(faults.held_out_quality(scored))
    return scored.select(*SLOT_KEY, "fold", "fault_score")


def score_with_saved_model(feed: FeedPlan, output_folder: str) -> DataFrame:
    """Return each slot's `fault_score` using the model saved by `train_and_score`."""
    features = faults.slot_features(feed.marked)
    model = LinearModel.load(
        StoredTable(features.sparkSession, f"{output_folder}/fault_model")
    )
    return faults.score_slots(features, model).select(*SLOT_KEY, "fault_score")
