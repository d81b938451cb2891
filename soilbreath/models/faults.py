"""Detect slots with analyser faults using a classifier trained on technicians' labels."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.functions.numbers import all_equal, steady_std
from soilbreath.models.linear import LinearModel, fit_classifier
from soilbreath.operators.feed import measured_concentrations
from soilbreath.operators.schedule import SLOT_KEY
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize

FEATURES = [
    "null_share",
    "extra_null_share",
    "flat_share",
    "mean_noise",
    "worst_noise",
    "noisy",
]


def slot_features(marked_readings: DataFrame) -> DataFrame:
    """Compute per-slot `FEATURES` that indicate dropouts, stuck channels, spikes and noise.

    Noise is measured relative to the same channel's other slots in the run, so the features are
    comparable across gases and instruments.
    """
    value = F.col("concentration")
    # Treat a run with no values as having one all-null channel so its slots aren't dropped.
    readings = marked_readings.withColumn("measured", F.greatest("measured", F.lit(1)))
    channel_stats = materialize(
        measured_concentrations(readings)
        .groupBy(*SLOT_KEY, "gas")
        .agg(
            F.avg(value.isNull().cast("int")).alias("nulls"),
            F.when(F.count(value) > 1, all_equal(value).cast("int")).alias("flat"),
            F.log(steady_std(F.when(F.col("settled"), value))).alias("log_std"),
        )
    )
    baselines = channel_stats.groupBy("run_id", "gas").agg(
        F.avg("nulls").alias("usual_nulls"), F.avg("log_std").alias("usual_log_std")
    )
    noise = F.col("log_std") - F.col("usual_log_std")
    return (
        join_lookup(channel_stats, baselines, ["run_id", "gas"], "cycle")
        .groupBy(SLOT_KEY)
        .agg(
            F.avg("nulls").alias("null_share"),
            F.avg(F.col("nulls") - F.col("usual_nulls")).alias("extra_null_share"),
            F.avg("flat").alias("flat_share"),
            F.avg(noise).alias("mean_noise"),
            F.max(noise).alias("worst_noise"),
            F.avg((noise > 1).cast("int")).alias("noisy"),
        )
        .fillna(0.0, FEATURES)
    )


def with_folds(features: DataFrame, slot_reviews: DataFrame) -> DataFrame:
    """Add each slot's `label` and `fold`: 'train', 'test', or 'none' if unlabelled."""
    labels = slot_reviews.filter("faulty IS NOT NULL").select(
        "run_id",
        F.col("cycle_no").alias("cycle"),
        F.col("sample_no").alias("sample"),
        F.col("faulty").alias("label"),
        F.when(F.col("held_out"), "test").otherwise("train").alias("fold"),
    )
    return features.join(labels, SLOT_KEY, "left").fillna("none", ["fold"])


def train_fault_model(slots: DataFrame) -> LinearModel:
    """Fit the fault classifier using only the 'train' fold from `with_folds`."""
    return fit_classifier(slots.filter("fold = 'train'"), FEATURES, penalty=0.02)


def score_slots(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add `fault_score`, the predicted fault probability from 0 to 1."""
    return features.withColumn("fault_score", model.probability())


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for the 'test' fold: label counts, accuracy and ROC AUC."""
    label = F.col("label")
    test_df = predictions.filter("fold = 'test'").select(label, "fault_score")
    auc = None
    if test_df.select(label).distinct().count() == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="fault_score")
        auc = evaluator.evaluate(test_df.withColumn("label", label.cast("double")))
    return test_df.agg(
        F.count_if(label).alias("n_faulty"),
        F.count_if(~label).alias("n_sound"),
        F.avg(((F.col("fault_score") > 0.5) == label).cast("int")).alias("accuracy"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
