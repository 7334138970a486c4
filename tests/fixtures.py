"""Hand-built tables for the unit tests. Every value is made up for the
tests; ids are sparse on purpose so that a join on a surrogate key instead of
a natural id cannot pass by accident."""

import datetime as dt
from decimal import Decimal as D

from salesmart import schemas

T0 = dt.datetime(2024, 1, 1)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


SHOPPERS = [
    (10, "Ada", "Quill", "ada.quill10@example.com", None, T0, T0),
    (20, "Bo", "Rill", "bo.rill20@example.com", "+1-555-0100", T0, T0),
]
PRODUCTS = [(30, "Desk Lamp", "Home", "Lumo", D("10.00"), None, T0, T0)]
STORES = [(40, "Main Street", "Avonlea", None, "Norland", True, T0, T0)]

# sale_id, time, quantity, unit_price, total, customer, product, store
SALES = [
    (1, "2024-03-01 00:00:00", 1, "10.00", "10.00", 10, 30, 40),   # first instant of the period
    (2, "2024-03-02 09:00:00", 2, "10.00", "20.00", 10, 30, 40),   # a Saturday
    (3, "2024-03-02 18:00:00", 1, "10.00", "10.00", None, 30, 40),  # guest, not an orphan
    (4, "2024-03-05 09:00:00", 3, "10.00", "30.00", 20, 30, 40),   # ties on count, wins on revenue
    (5, "2024-03-05 10:00:00", 1, "9.99", "9.99", 99, 30, 40),     # unknown customer, kept
    (6, "2024-03-31 00:00:00", 1, "10.00", "10.00", 20, 30, 40),   # end day at midnight
    (7, "2024-03-31 15:00:00", 1, "10.00", "10.00", 20, 30, 40),   # end day, whole days only
    (8, "2024-04-01 12:00:00", 1, "10.00", "10.00", 10, 99, 40),   # unknown product, dropped
    (9, "2024-04-02 12:00:00", 1, "10.00", "10.00", 10, 30, 99),   # unknown store, dropped
    (10, None, 0, "10.00", "0.00", 10, 30, 40),                     # no time, no quantity
]


def purchases_rows(rows=SALES):
    return [(sid, ts(t), q, D(p), D(a), c, pr, st, ts(t) or T0) for sid, t, q, p, a, c, pr, st in rows]


def tables(spark, sales=SALES):
    return {
        "shoppers": spark.createDataFrame(SHOPPERS, schemas.SHOPPERS),
        "products": spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        "stores": spark.createDataFrame(STORES, schemas.STORES),
        "purchases": spark.createDataFrame(purchases_rows(sales), schemas.PURCHASES),
    }
