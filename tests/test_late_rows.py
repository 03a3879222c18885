import datetime as dt

from tapline.operators.lateness import late_data_impact


def test_events_are_dealt_to_anchors_only_as_sums(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [("u", "a", day + dt.timedelta(days=d), day + dt.timedelta(days=d + late)) for d, late in ((0, 0), (10, 15), (22, 0), (24, 0))]
    prints = spark.createDataFrame(rows, "user_id string, value_prop_id string, timestamp timestamp_ntz, received_at timestamp_ntz")
    pays = prints.selectExpr("*", "2.5D AS amount")
    found = late_data_impact(prints, prints.limit(0), pays)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Join") > plan.rindex("Generate explode(sequence(")
    known = {r["anchor"].day: (r["known_mean"], r["final_mean"]) for r in found.where("metric = 'total_amount_3w'").collect()}
    # the payment of the 11th arrives on the 26th, after both anchors with recent impressions but the last
    assert known[23] == (0.0, 2.5) and known[25] == (0.0, 2.5)
