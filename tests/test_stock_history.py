"""Stock-out periods and recall traces on hand-made movements."""

import datetime as dt

from rxflow.operators import inventory as inv


def at(month, hour):
    return dt.datetime(2026, month, 1, hour)


def test_stockouts_run_over_batches_and_months(spark):
    rows = [
        ("p", "w", at(1, 1), 10), ("p", "w", at(1, 2), -10), ("p", "w", at(1, 3), -5), ("p", "w", at(1, 4), 20),
        # Together these two leave nothing, and the stock stays out over two month's ends, one of them without movements.
        ("p", "w", at(1, 9), -5), ("p", "w", at(1, 9), -10), ("p", "w", at(2, 1), -1), ("p", "w", at(4, 1), -1), ("p", "w", at(4, 2), 3),
        ("p", "w", at(5, 1), -1),  # never comes back
        ("p", "other", at(1, 1), 1), ("q", "w", at(1, 1), -1), ("q", "w", at(3, 1), 2),
    ]
    got = inv.stockout_periods(spark.createDataFrame(rows, "product_id string, warehouse_id string, event_time timestamp, quantity_delta int"))
    assert sorted(map(tuple, got.collect())) == [
        ("p", "w", at(1, 2), at(1, 4), -5), ("p", "w", at(1, 9), at(4, 2), -2), ("p", "w", at(5, 1), None, 0), ("q", "w", at(1, 1), at(3, 1), -1),
    ]


def test_recalled_lots_name_suppliers_and_sales(spark):
    rows = [
        ("p", "w", "b", "STOCK_RECEIVED", 10, "s2", None), ("p", "w", "b", "STOCK_RECEIVED", 5, "s1", None), ("p", "w", "b", "STOCK_RECEIVED", 1, "s1", None),
        ("p", "w", "b", "STOCK_SOLD", -7, "s9", "z"), ("p", "w", "b", "STOCK_SOLD", -9, None, "a"), ("p", "w", "B", "STOCK_ADJUSTED", -1, "s1", "x"),
        ("fine", "w", "b", "STOCK_RECEIVED", 10, "s", None),
    ]
    ddl = "product_id string, warehouse_id string, batch_number string, event_type string, quantity_delta int, supplier_id string, sale_id string"
    products = spark.createDataFrame([("p", "Brand", "recalled"), ("fine", "Other", "active")], "product_id string, brand_name string, status string")
    got = inv.recall_trace(spark.createDataFrame(rows, ddl), products)
    assert sorted(map(tuple, got.collect())) == [
        ("p", "w", "B", "Brand", "recalled", 0, 0, -1, [], []), ("p", "w", "b", "Brand", "recalled", 16, 16, 0, ["s1", "s2"], ["a", "z"]),
    ]
