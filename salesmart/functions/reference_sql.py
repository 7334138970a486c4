"""Fragments for the reference SQL that states what each query returns.

The reference statements are written for DuckDB over the tables registered
as views under their own names, and the tests compare each query with its
statement. DuckDB's ``avg`` of a decimal is a double, so exact means are
written in integer arithmetic: ``rhu`` rounds ``num / den`` half up (away
from zero on ties) for integer operands.
"""

from __future__ import annotations


def rhu(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half up, for ``den > 0``."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def mean_money(cents_sum: str, n: str, places: int, precision: int) -> str:
    """Exact mean of a 2-place decimal whose sum in cents is ``cents_sum``."""
    scaled = f"(({cents_sum}) * {10 ** places})"
    return (f"CAST({rhu(scaled, f'100 * ({n})')} / {float(10 ** places)!r} "
            f"AS DECIMAL({precision},{places}))")


def mean_int(int_sum: str, n: str, places: int, precision: int) -> str:
    """Exact mean of integers whose sum is ``int_sum``."""
    scaled = f"(CAST({int_sum} AS HUGEINT) * {10 ** places})"
    return f"CAST({rhu(scaled, n)} / {float(10 ** places)!r} AS DECIMAL({precision},{places}))"


# Distinct sales with a known product and store.
KNOWN_SALES = """SELECT DISTINCT * FROM purchases
    WHERE product_id IN (SELECT product_id FROM products)
      AND location_id IN (SELECT location_id FROM stores)"""

# The star's fact rows: known sales with a timestamp, plus their calendar day.
FACT_ROWS = f"""SELECT *, CAST(sale_timestamp AS DATE) AS sale_date FROM ({KNOWN_SALES}) k
    WHERE sale_timestamp IS NOT NULL"""

# Default period of the sales queries, both models.
NORMALIZED_PERIOD = ("sale_timestamp >= TIMESTAMP '2023-01-01 00:00:00' "
                     "AND sale_timestamp <= TIMESTAMP '2024-12-31 00:00:00'")
WHOLE_DAYS_PERIOD = "CAST(sale_timestamp AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"

# The current version of each shopper.
CURRENT_SHOPPERS = """SELECT * FROM shoppers s
    WHERE updated_at = (SELECT max(updated_at) FROM shoppers t WHERE t.customer_id = s.customer_id)"""

# The geography view.
GEO_VIEW = """SELECT g.cust_id, g.cust_first_name, g.cust_last_name, g.cust_gender, g.cust_marital_status,
           g.cust_year_of_birth, g.cust_income_level, g.cust_credit_limit,
           g.cust_city AS city, g.cust_state_province AS state, g.country_id, c.country_name,
           c.country_subregion AS subregion, c.country_region AS region
    FROM geo_customers g JOIN countries c ON g.country_id = c.country_id"""
