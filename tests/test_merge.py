"""Type-1 upserts and the type-2 history on hand-built batches (all values
made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

from salesmart import schemas
from salesmart.operators import history, merge

T0 = dt.datetime(2024, 6, 1)
LOAD = dt.datetime(2025, 1, 1)


def geo(cust_key, cust_id, last, credit, city="Avonlea", country=1):
    return (cust_key, cust_id, "Ann", last, "F", "Single", 1980, "Band-1", credit, city, "North", country, T0, T0)


def change(change_id, cust_id, last, credit, city="Avonlea", country=1, at=None):
    return (change_id, cust_id, "Ann", last, "F", "Single", 1980, "Band-1", credit, city, "North", country,
            at or dt.datetime(2025, 1, 1 + change_id % 20))


def test_scd1_upsert_cases_and_idempotence(spark):
    current = spark.createDataFrame([
        geo(5, 100, "Same", D("10.00")), geo(9, 200, "Old", D("20.00")), geo(12, 300, "Keep", D("30.00")),
        geo(14, 400, "Multi", D("40.00")),
    ], schemas.GEO_CUSTOMERS)
    batch = spark.createDataFrame([
        change(1, 100, "Same", D("10.00")),            # repeats current values
        change(2, 200, "New", D("20.00")),             # changes a name
        change(3, 300, "Keep", None),                  # sets an attribute to NULL
        change(4, 900, "Fresh", D("90.00")),           # a new customer
        change(5, 400, "First", D("41.00")),           # two changes, the later wins
        change(8, 400, "Second", D("42.00")),
        change(8, 400, "Second", D("42.00")),          # an exact repeat
        change(6, 800, "Earlier", D("80.00")),         # a second new customer, lower id
    ], schemas.PROFILE_CHANGES)
    out = merge.upsert_customers_scd1(current, batch, LOAD)
    rows = {r.cust_id: r for r in out.collect()}
    assert rows[100].updated_at == T0 and rows[100].customer_key == 5
    assert rows[200].cust_last_name == "New" and rows[200].updated_at == LOAD and rows[200].created_at == T0
    assert rows[300].cust_credit_limit is None and rows[300].updated_at == LOAD
    assert rows[400].cust_last_name == "Second" and rows[400].customer_key == 14
    assert (rows[800].customer_key, rows[900].customer_key) == (15, 16)
    assert rows[900].created_at == LOAD == rows[900].updated_at
    again = {r.cust_id: r for r in merge.upsert_customers_scd1(out, batch, LOAD).collect()}
    assert again == rows


def test_country_upsert_keys_on_trimmed_name(spark):
    countries = spark.createDataFrame([
        (1, "Norland", "North", "Boreal"), (4, "Estavia", "Coast", "Boreal"), (7, "Estavia", "Coast", "Boreal"),
    ], schemas.COUNTRIES)
    feed = spark.createDataFrame([
        ("  NORLAND ", "Elsewhere", "Else", dt.datetime(2025, 1, 1)),  # exists: adds nothing
        ("Quorra", "Isles", "Austral", dt.datetime(2025, 1, 3)),
        ("Quorra", "Isles", "Austral", dt.datetime(2025, 1, 4)),       # same new name again
        (" Brelith", "Gulf", "Oriens", dt.datetime(2025, 1, 2)),       # padded new name
        ("Veldra", "Shore", "Occasus", dt.datetime(2025, 1, 6)),
        ("Veldra", "Plains", "Occasus", dt.datetime(2025, 1, 5)),      # earliest row wins
    ], schemas.COUNTRY_FEED)
    out = merge.upsert_countries(countries, feed)
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [
        (1, "Norland", "North", "Boreal"), (4, "Estavia", "Coast", "Boreal"), (7, "Estavia", "Coast", "Boreal"),
        (8, "Brelith", "Gulf", "Oriens"), (9, "Quorra", "Isles", "Austral"), (10, "Veldra", "Plains", "Occasus"),
    ]
    assert sorted(tuple(r) for r in merge.upsert_countries(out, feed).collect()) == rows


def test_history_starts_versions_only_on_real_changes(spark):
    current = spark.createDataFrame([geo(5, 100, "A", D("10.00"))], schemas.GEO_CUSTOMERS)
    batch = spark.createDataFrame([
        change(1, 100, "A", D("10.00"), at=dt.datetime(2025, 1, 2)),   # no change
        change(2, 100, "B", D("10.00"), at=dt.datetime(2025, 1, 3)),   # version 2
        change(3, 100, "B", None, at=dt.datetime(2025, 1, 4)),         # version 3: to NULL
        change(4, 100, "B", None, at=dt.datetime(2025, 1, 5)),         # no change
        change(5, 700, "N", D("1.00"), at=dt.datetime(2025, 1, 6)),    # only in the batch
    ], schemas.PROFILE_CHANGES)
    rows = [tuple(r) for r in history.scd2_customer_history(current, batch)
            .select("cust_id", "version", "cust_last_name", "valid_from", "valid_to", "is_current")
            .orderBy("cust_id", "version").collect()]
    assert rows == [
        (100, 1, "A", T0, dt.datetime(2025, 1, 3), False),
        (100, 2, "B", dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4), False),
        (100, 3, "B", dt.datetime(2025, 1, 4), None, True),
        (700, 1, "N", dt.datetime(2025, 1, 6), None, True),
    ]


def test_upserts_replace_the_current_geography_version(spark):
    import tempfile
    from salesmart.plans import jobs
    from salesmart.plans.warehouse import Warehouse
    from tests.conftest import data_dir, rows_of_spark

    folder = data_dir("sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="geo-") + "/wh")
    first = rows_of_spark(jobs.upsert_customers_scd1(spark, folder, warehouse=wh))
    assert rows_of_spark(jobs.upsert_customers_scd1(spark, folder, warehouse=wh)) == first
    countries = rows_of_spark(jobs.upsert_countries(spark, folder, warehouse=wh))
    assert rows_of_spark(jobs.upsert_countries(spark, folder, warehouse=wh)) == countries
    assert rows_of_spark(wh.table("geography", "geo_customers")) == first
