"""Three landing waves through bronze, silver and gold, with an injected clock.

All rows are made up for the test. Wave n is stamped T_n = 2025-01-0n.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from tarmac.plans import pipeline, reports
from tarmac.streaming import ingest, silver

T = {n: dt.datetime(2025, 1, n) for n in (1, 2, 3)}

WAVES = {
    1: {
        "bookings": "booking_id,passenger_id,flight_id,amount,booking_date\n"
                    "B1,P1,F1,100.00,2024-12-01\nB2,P2,F1,200.00,2024-12-01\nB3,P1,F2,-50.00,2024-12-02\n"
                    ",P2,F2,75.00,2024-12-02\nB4,P9,F2,abc,not-a-date\nB5,P2,F4,80.00,2024-12-03\n",
        "passengers": "passenger_id,name,gender,nationality\n"
                      'P1,"  aDA  lovelace ",FEMALE,uk\nP2,sean o\'BRIEN," male",ireland\nP3,jean-LUC,x,USA\n'
                      'P4,,Male,peru\n,nobody,Other,chile\nP5,"   ",,japan\n',
        "flights": "flight_id,airline,origin,destination,flight_date\n"
                   'F1,KLM,amsterdam,paris,2025-02-01\nF2,blue air," PARIS",paris,2025-02-02\n'
                   "F3,blue air,,lima,2025-02-03\nF4,blue air,lima,paris,2025-02-30\n,KLM,lima,paris,2025-02-04\n",
        "airports": "airport_id,airport_name,city,country\n"
                    "A1,schiphol,AMSTERDAM,netherlands\nA2,charles de gaulle,paris,france\nA3,orly,paris,france\n"
                    "A4,,,peru\n,nowhere,lima,\n",
    },
    2: {
        "bookings": "amount,booking_id,passenger_id,flight_id,booking_date\n"
                    "120.00,B1,P1,F1,2024-12-01\n200.0,B2,P2,F1,2024-12-01\n40.00,B4,P9,F2,2024-12-04\n"
                    "80.00,B5,P2,F4,2024-12-05\n",
        "passengers": "passenger_id,name,gender,nationality\nP1,ada king,female,\nP2,,male,france\n",
        "flights": "flight_id,airline,origin,destination,flight_date\nF1,KLM,amsterdam,paris,2025-02-05\n",
        "airports": "airport_id,airport_name,city,country\nA3,paris orly,paris,france\n",
    },
    3: {
        "bookings": "booking_id,passenger_id,flight_id,amount,booking_date,status\n"
                    "B1,P1,F1,100.00,2024-12-01,\nB6,P3,F2,60.00,2024-12-06,held\nB6,P3,F2,60.00,2024-12-06,held\n"
                    "B7,P3,F1,30.00,2024-12-06,paid,surplus\n",
    },
}


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _land(layout, wave):
    arrivals = []
    for dataset, text in WAVES[wave].items():
        path = f"{_local(layout.landing(dataset))}/w{wave}.csv"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        arrivals.append(("file:" + path, T[wave]))
    return arrivals


def test_three_waves(spark, tmp_lake):
    layout = pipeline.Layout(tmp_lake)
    arrivals = []
    counts = None
    for wave in (1, 2, 3):
        arrivals += _land(layout, wave)
        clock = spark.createDataFrame(arrivals, ingest.ARRIVAL_LOG_SCHEMA)
        counts = {r.table_name: r.n_rows for r in pipeline.run(spark, layout, ingest_time=clock).collect()}

    bronze = ingest.read_bronze(spark, layout.ingest_spec("bookings"))
    assert bronze.count() == 14
    assert [r.booking_id for r in bronze.where(F.col("_rescued_data").isNotNull()).collect()] == ["B7"]

    hist = pipeline.silver_table(spark, layout, "bookings")
    got = sorted((
        (r.booking_id, r.amount, str(r.booking_date), r.status, r.last_updated.day,
         r["__START_AT"].day, None if r["__END_AT"] is None else r["__END_AT"].day)
        for r in hist.collect()
    ), key=repr)
    assert got == sorted([
        ("B1", 100.0, "2024-12-01", None, 1, 1, 2), ("B1", 120.0, "2024-12-01", None, 2, 2, 3),
        ("B1", 100.0, "2024-12-01", None, 3, 3, None), ("B2", 200.0, "2024-12-01", None, 2, 1, None),
        ("B3", -50.0, "2024-12-02", None, 1, 1, None), ("B4", None, "None", None, 1, 1, 2),
        ("B4", 40.0, "2024-12-04", None, 2, 2, None), ("B5", 80.0, "2024-12-03", None, 1, 1, 2),
        ("B5", 80.0, "2024-12-05", None, 2, 2, None), ("B6", 60.0, "2024-12-06", "held", 3, 3, None),
        ("B7", 30.0, "2024-12-06", "paid", 3, 3, None),
    ], key=repr)

    fact = pipeline.gold_table(spark, layout, "fact_bookings")
    assert counts["fact_bookings"] == 7
    assert fact.agg(F.sum("amount")).first()[0] == 460.0

    dim_p = sorted((tuple(r) for r in pipeline.gold_table(spark, layout, "dim_passengers").collect()), key=repr)
    assert dim_p == sorted([("P1", "Ada King", "Female", None), ("P2", "Sean O'brien", "Male", "Ireland"),
                            ("P3", "Jean-luc", "X", "Usa"), ("P5", "", None, "Japan")], key=repr)
    dim_f = pipeline.gold_table(spark, layout, "dim_flights")
    assert sorted(((r.flight_id, r.airline, r.origin, r.destination, str(r.flight_date)) for r in dim_f.collect()),
                  key=repr) == [
        ("F1", "Klm", "Amsterdam", "Paris", "2025-02-05"), ("F2", "Blue Air", "Paris", "Paris", "2025-02-02"),
        ("F3", "Blue Air", None, "Lima", "2025-02-03")]
    dim_a = sorted(tuple(r) for r in pipeline.gold_table(spark, layout, "dim_airports").collect())
    assert dim_a == [("A1", "Schiphol", "Amsterdam", "Netherlands"), ("A2", "Charles De Gaulle", "Paris", "France"),
                     ("A3", "Paris Orly", "Paris", "France")]

    rev = {r.airline: (r.n_bookings, r.revenue) for r in reports.revenue_by_airline(fact, dim_f).collect()}
    assert rev == {"Klm": (3, 330.0), "Blue Air": (3, 50.0), None: (1, 80.0)}

    metrics = None
    quarantined = {}
    for d in ("bookings", "passengers", "flights", "airports"):
        m = silver.read_metrics(spark, layout.silver_spec(d))
        metrics = m if metrics is None else metrics.unionByName(m)
        quarantined[d] = silver.read_quarantine(spark, layout.silver_spec(d)).count()
    totals = {r.rule: (r.n, r.f, r.z) for r in metrics.groupBy("rule").agg(
        F.sum("n_rows").alias("n"), F.sum("n_failed").alias("f"), F.sum("n_null").alias("z")).collect()}
    assert totals == {
        "valid_booking_id": (14, 1, 0), "valid_price": (14, 2, 1), "valid_passenger_id": (8, 1, 0),
        "valid_name": (8, 2, 0), "valid_gender": (8, 2, 1), "valid_flight_id": (6, 1, 0),
        "valid_flight_date": (6, 1, 0), "valid_route": (6, 2, 1), "valid_airport_id": (6, 1, 0),
        "valid_airport_name": (6, 1, 0), "valid_airport_city": (6, 1, 0), "valid_airport_country": (6, 1, 0),
    }
    assert quarantined == {"bookings": 1, "passengers": 3, "flights": 2, "airports": 2}

    # A run with no new files changes no table.
    before = {n: pipeline.gold_table(spark, layout, n).count() for n in pipeline.GOLD_TABLES}
    versions = {n: len(os.listdir(_local(layout.gold(n)))) for n in pipeline.GOLD_TABLES}
    pipeline.run(spark, layout, ingest_time=spark.createDataFrame(arrivals, ingest.ARRIVAL_LOG_SCHEMA))
    assert before == {n: pipeline.gold_table(spark, layout, n).count() for n in pipeline.GOLD_TABLES}
    assert versions == {n: len(os.listdir(_local(layout.gold(n)))) for n in pipeline.GOLD_TABLES}
