"""Tables kept current by streams equal a full refresh, whatever the order in which their inputs arrive."""

from oracle import normalize
from riverbed import schemas
from riverbed.plans import lake
from riverbed.streaming import live_lake

# Made-up customers and readings. Ann has two consent records, Bob consents late, Cid never does.
CUSTOMERS = [("Ann", "a@x", "1", "2000-01-01", "S1", 1, 1, 5, None), ("Ann", "a@x", "2", "2000-01-01", "S1", 1, 2, 6, None),
             ("Bob", "b@x", "3", "2000-01-01", "S2", 1, 1, None, None), ("Bob", "b@x", "3", "2000-01-01", "S2", 1, 9, 9, None),
             ("Cid", "c@x", "4", "2000-01-01", "S3", 1, 1, 0, None), ("Dee", None, "5", "2000-01-01", None, 1, 1, 3, None)]
READINGS = [("a@x", 10, 0.0, 0.0, 1.0), ("a@x", 10, 0.0, 0.0, 1.0), ("b@x", 20, 1.0, 0.0, 0.0), ("c@x", 30, 1.0, 1.0, 0.0), (None, 40, None, 1.0, 0.0)]
TRAINER = [(10, "S1", 1.0), (10, "S1", 1.0), (20, "S3", 2.0), (20, "S2", 2.0), (30, "S3", 3.0), (40, None, 4.0), (None, "S2", 5.0)]
LANDED = {"customer_landing": (CUSTOMERS, schemas.CUSTOMER), "accelerometer_landing": (READINGS, schemas.ACCELEROMETER),
          "step_trainer_landing": (TRAINER, schemas.STEP_TRAINER)}


def land(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def full_refresh(spark, folder):
    customers, readings, trainer = (spark.read.parquet(f"{folder}/{t}.parquet") for t in LANDED)
    trusted = lake.customer_trusted(customers)
    acc = lake.accelerometer_trusted(trusted, readings)
    curated = lake.customer_curated(trusted, readings)
    return {"customer_trusted": trusted, "accelerometer_trusted": acc, "customer_curated": curated,
            "step_trainer_trusted": lake.step_trainer_trusted(trainer, curated),
            "machine_learning_curated": lake.machine_learning_curated(trainer, acc)}


def assert_zones_are_current(spark, folder):
    live, full = live_lake.refresh_zones(spark, folder), full_refresh(spark, folder)
    for zone in live_lake.ZONES:
        assert normalize(live[zone].collect()) == normalize(full[zone].collect()), zone


def test_live_zones_equal_a_full_refresh_in_any_order_of_arrival(spark, scratch):
    first, rest = slice(0, None, 2), slice(1, None, 2)
    arrivals = [[slice(0, 0), first, first], [slice(0, None), None, None], [None, rest, rest], [None, None, None]]
    for arrival in arrivals:
        for (table, (rows, schema)), part in zip(LANDED.items(), arrival):
            if part is not None:
                land(spark, scratch, table, rows[part], schema)
        assert_zones_are_current(spark, scratch)
