"""Master files in CSV: odd fields neither shift others nor split records."""

import csv

from quotelens.sources.masters import load_master_csv


def test_odd_fields_keep_their_places(spark, scratch):
    # made-up rows
    firms = [["trader", "name", "entity", "entity name"], [1, 'A "b", \\', 10, "x\ny"], [1, 'A "b", \\', 10, "x\ny"], [2, "", 20, "\\"]]
    bonds = [["isin", *"abcdefgh", "price", "lot"], [" XS1", "a,b", *"bcdefgh", "12.5", 1], ["XS2", 'q"\r\n', *"bcdefgh", " 3", 1], ["XS3", "", *"bcdefgh", "7", 1]]
    for name, rows in (("firms", firms), ("bonds", bonds)):
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(rows)
    rows = sorted(map(tuple, load_master_csv(spark, f"{scratch}/firms.csv", f"{scratch}/bonds.csv").collect()), key=str)
    one = ("counterparties", 1, 10, None, None)
    assert rows == [one, one, ("counterparties", 2, 20, None, None), ("instruments", None, None, " XS1", 12.5), ("instruments", None, None, "XS3", 7.0)]
