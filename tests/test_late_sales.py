"""Late arrivals from a stream that is stopped and started again."""

import tempfile

from salesmart import schemas
from salesmart.plans import jobs
from salesmart.streaming import common, late_sales
from tests import fixtures
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def test_one_file_equals_the_reference_sql(spark):
    assert_same_rows(jobs.late_sales_monitor(spark, data_dir("odd")), late_sales.LATE_SALES_SQL, data_dir("odd"))


def test_restarts_and_old_copies(spark):
    folder, stores = tempfile.mkdtemp(prefix="late-"), fixtures.tables(spark)["stores"]

    def arrive(*rows):
        sales = [(i, fixtures.ts(at), 1, fixtures.D("10.00"), fixtures.D("10.00"), None, 30, store, fixtures.ts(recorded))
                 for i, at, recorded, store in rows]
        spark.createDataFrame(sales, schemas.PURCHASES).coalesce(1).write.mode("append").parquet(f"{folder}/arrived")

    def report():
        stream = common.purchases_stream(spark, f"{folder}/arrived", files_per_trigger=1)
        late_sales.start_late_sales(stream, stores, f"{folder}/target", f"{folder}/checkpoint").awaitTermination()
        return rows_of_spark(late_sales.late_sales_report(spark, f"{folder}/target").selectExpr(
            "sale_date", "sales_at_close", "int(revenue_at_close)", "late_sales", "int(late_revenue)"))

    on_time = (1, "2024-03-01 10:00:00", "2024-03-01 10:01:00", 40)
    arrive(on_time, on_time, (2, "2024-03-01 23:00:00", "2024-03-02 23:59:59", 40),
           (3, None, "2024-03-01 10:00:00", 40), (4, "2024-03-01 10:00:00", "2024-03-01 10:00:00", 99))
    assert report() == [("2024-03-01", 2, 20, 0, 0)]
    late = (5, "2024-03-01 11:00:00", "2024-03-03 00:00:00", 40)
    arrive(late, on_time)
    arrive((6, "2024-06-01 11:00:00", "2024-06-01 11:00:00", 40), late)
    arrive(on_time, late)  # copies that come months later
    expected = [("2024-03-01", 2, 20, 1, 10), ("2024-06-01", 1, 10, 0, 0)]
    assert report() == expected
    assert report() == expected
    assert [r["sale_id"] for r in spark.read.parquet(late_sales.late_sales_path(f"{folder}/target")).collect()] == [5]
