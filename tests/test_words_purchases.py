import datetime

from logloom.plans import deliveries, purchases

T0 = datetime.datetime(2026, 3, 2, 10, 0, 0)
SCHEMA = "topic string, partition int, offset bigint, ts timestamp, value string"


def envelope(spark, topic, values, seconds=10, partitions=1):
    rows = [(topic, i % partitions, i, T0 + datetime.timedelta(seconds=seconds * i), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_purchase_quantities(spark):
    msgs = envelope(spark, "shop_events",
                    ["u1,food,rice,5,2,x", "u1,food,rice,5,3,x", "u1,food,rice,5.0,4,x",
                     "u1,food,rice,5, two,x", "u2,food", "u3,a,b,c,,,", "u4,a,b,c,,x"], seconds=1)
    rows = {r["price"]: (r["quantity_concat"], r["quantity_sum"], r["messages"])
            for r in purchases.purchase_quantities(purchases.purchase_records(msgs)).collect()}
    assert rows["5"] == ("23 two", 5, 3)
    assert rows["5.0"] == ("4", 4, 1)
    assert rows["c"] == ("", None, 1)
    rejects = purchases.purchase_rejects(msgs).collect()
    assert sorted(r["value"] for r in rejects) == ["u2,food", "u3,a,b,c,,,"]


def test_quantity_concat_follows_offsets_not_arrival(spark):
    rows = [("shop_events", 0, 5, T0, "u,c,p,1,9,x"), ("shop_events", 0, 2, T0, "u,c,p,1,1,x")]
    msgs = spark.createDataFrame(rows, SCHEMA)
    got = purchases.purchase_quantities(purchases.purchase_records(msgs)).collect()[0]
    assert got["quantity_concat"] == "19"


def test_delivery_reports(spark):
    msgs = envelope(spark, "orders_web", ["a", "b", "c"], seconds=4, partitions=2)
    twice = msgs.unionByName(msgs.where("offset = 0"))
    report = {r["partition"]: tuple(r)[2:] for r in deliveries.redelivery_report(twice).collect()}
    assert report == {0: (3, 2, 1, 0, 2), 1: (1, 1, 0, 1, 1)}
    offsets = sorted((r["batch_start"].second, r["partition"], r["from_offset"], r["messages"])
                     for r in deliveries.offset_report(twice).collect())
    assert offsets == [(0, 0, 0, 2), (0, 1, 1, 1)]
