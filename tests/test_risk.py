"""The late-delivery model beats chance on held-out recent orders and is calibrated."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlens.operators.risk import late_rates
from marketlens.plans import queries


def test_held_out_orders_are_ranked_and_calibrated(spark, data_dir):
    scored = queries.late_delivery_risk(spark, f"{data_dir}/sf0.1").cache()
    held_out = scored.where(F.col("delivered_late").isNotNull()).withColumn(
        "label", F.col("delivered_late").cast("double")
    )
    assert held_out.count() > 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(held_out)
    assert auc > 0.65
    observed, predicted = held_out.agg(F.avg("label"), F.avg("late_probability")).first()
    assert abs(observed - predicted) < 0.05
    late, found, flagged = held_out.agg(
        F.sum("label"), F.count_if(F.col("predicted_late") & F.col("delivered_late")), F.count_if("predicted_late")
    ).first()
    assert found >= 0.4 * late and found / flagged > 1.5 * observed
    probabilities = scored.agg(F.min("late_probability"), F.max("late_probability")).first()
    assert 0.0 <= probabilities[0] <= probabilities[1] <= 1.0
    open_orders = scored.where(~F.lower("order_status").isin("delivered", "canceled", "unavailable")).count()
    assert open_orders > 0


def test_rates_leave_out_the_own_fold(spark):
    rows = [("a", 0, 1.0), ("a", 0, 0.0), ("a", 1, 1.0), ("a", 5, None), ("b", 1, 0.0)]
    prior = spark.createDataFrame([(0.5,)], "prior double")
    found = late_rates(spark.createDataFrame(rows, "k string, fold int, late double"), "k", prior, 2.0)
    rates = {(r.k, r.fold): r.rate for r in found.collect()}
    # (late in other folds + 0.5 * 2) / (orders in other folds + 2)
    assert rates == {("a", 0): 2 / 3, ("a", 1): 2 / 4, ("a", 5): 3 / 5, ("b", 1): 1 / 2}
