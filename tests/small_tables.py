"""One small folder of input tables, made up for the tests, whose query results can be worked out by hand."""

import datetime as dt

from pricebands.sources.tables import SCHEMAS


def day(month, number):
    return dt.datetime(2025, month, number)


POSTS = [
    (1, 10, 1, "4GB", "64GB", 10e6, True, "Box  and charger", day(1, 5)), (1, 10, 1, "4GB", "64GB", 10e6, True, "Box  and charger", day(1, 5)),
    (2, 10, 1, None, " ", 12e6, True, "box and CHARGER ", day(2, 3)), (3, 10, 1, None, None, 14e6, True, None, day(2, 9)),
    (4, 10, 2, None, None, 30e6, True, "\tbox and charger", day(2, 10)), (5, 99, 2, None, None, 34e6, True, "", None),
    (6, 10, 1, None, None, None, True, "x", day(1, 6)), (7, 10, 1, None, None, 1_111_111.0, True, "x", day(1, 6)),
    (8, 10, 1, None, None, 0.0, None, "طرح کپی", day(1, 6)), (9, 10, None, None, None, 10e6, True, "x", day(1, 7)),
    (10, 10, 1, None, None, 3e8, False, "كپي", day(1, 7)), (11, 20, 3, None, None, float("nan"), True, "x", day(1, 7)),
]
CHANGES = [
    (1, 1, day(1, 10), 9e6, True, "new", False), (1, 1, day(1, 10), 9e6, True, "new", False), (2, 1, day(1, 12), 8e6, True, "new", False),
    (3, 2, day(2, 7), None, None, None, True), (4, 3, day(2, 10), None, None, None, True), (5, 3, day(2, 8), 1e6, True, "late", False),
    (6, 6, day(1, 16), None, None, None, True), (7, 404, day(1, 16), None, None, None, True), (8, 4, day(2, 12), None, None, None, True),
    (9, 4, day(2, 12), 31e6, True, "again", False),
]
TABLES = {
    "market_posts": POSTS,
    "post_changes": CHANGES,
    "phone_main": [(10, "Alpha", "x"), (20, " alpha ", None), (30, "Beta", "x")],
    "phone_models": [(1, 10, "4GB", "64GB"), (2, 10, None, "64GB"), (3, 20, "4GB", "64GB"), (4, 77, "4GB", "64GB")],
    "price_targets": [("Alpha", "4GB", "64GB", None, "9,000,000", "15,000,000"), ("Alpha", "4GB", "64GB", "yes", "9000000", "16,000,000"),
                      ("Alpha", None, "64GB", "ignore", "?", ""), ("Beta", "4GB", "64GB", "Ignore", "1", "2")],
    "band_overrides": [(1, 0.5, None)],
}


def write_small_tables(spark, folder):
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
