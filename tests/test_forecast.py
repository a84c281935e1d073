"""The attendance forecast: how good it is, and that nothing after the cut reaches it."""

from pyspark.sql import functions as F

from rollcall.plans import forecast
from rollcall.plans.tableset import TableSet
from rollcall.sources.tables import read_table

NAMES = ("students", "study_groups", "schedule", "classes", "courses", "attendances")


def test_forecast_beats_the_constant_and_ignores_later_marks(spark, data_dir):
    t = TableSet(**{n: read_table(spark, f"{data_dir}/sf0.01", n) for n in NAMES})
    found = forecast.attendance_forecast(t).cache()
    quality = forecast.forecast_quality(t, found).first()
    assert quality.pairs == found.count() > 0
    assert quality.error < 0.95 * quality.constant_error
    assert found.where("probability IS NULL OR probability < 0 OR probability > 1").isEmpty()
    # Later marks turned round change nothing.
    later = F.col("recorded_at") >= F.lit("2024-07-01T00:00:00Z").cast("timestamp")
    turned = t.attendances.withColumn("presence", F.when(later, ~F.col("presence")).otherwise(F.col("presence")))
    assert forecast.attendance_forecast(t.replace(attendances=turned)).exceptAll(found).isEmpty()
    found.unpersist()


def test_the_weight_follows_how_much_students_differ(spark):
    weight = lambda rows: forecast.fit(spark.createDataFrame(rows, "attended long, total long")).first()
    alike, apart, none = weight([(5, 10)] * 50), weight([(0, 10), (10, 10)] * 25), weight([])
    assert alike.mean == apart.mean == none.mean == 0.5
    assert apart.weight < 0.1 < 1000 < alike.weight and none.weight > 1000
