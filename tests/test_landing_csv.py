"""Landed CSV files: parsing by each file's header, and loading a folder into the raw tables."""

from __future__ import annotations

import os
from voxstar.schemas import LANDING_FIELDS
from voxstar.sources.landing_csv import parse_landed_csv, read_feedback_csv

LONG_REVIEW = "very good " * 20_000


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def _landed(folder: str) -> None:
    """Files made up for the test: two column orders, a blank line, a short and a long record."""
    _write(folder, "day 1/a.csv",
           "FeedbackID,CustomerID,CategoryID,ReviewText,Rating\r\n"
           '1,10,100,"fits, ""well""\nand\r\nlooks good",5\r\n'
           "\r\n"
           "2,10,100\r\n"
           f"3,11,100,{LONG_REVIEW},4\r\n"
           "4,11,100,fine,3,extra\r\n"
           '5,12,101,"",2\r\n')
    _write(folder, "b+c [1].csv", "Rating,FeedbackID,Unknown,CustomerID,CategoryID\n1,6,x,13,101\n2,7,x,13\n")
    _write(folder, "header_only.csv", "FeedbackID,Rating\n")
    _write(folder, "empty.csv", "")


def test_records_follow_their_own_header(spark, scratch):
    _landed(scratch)
    rows = {(r.src_file, r.record_no): r for r in parse_landed_csv(spark, scratch).collect()}
    assert sorted(rows) == [("b+c [1].csv", 1), ("b+c [1].csv", 2)] + [("day 1/a.csv", n) for n in range(1, 6)]
    first = rows["day 1/a.csv", 1]
    assert (first.FeedbackID, first.ReviewText, first.Rating, first.Email) == ("1", 'fits, "well"\nand\r\nlooks good', "5", None)
    assert rows["day 1/a.csv", 3].ReviewText == LONG_REVIEW
    assert rows["day 1/a.csv", 5].ReviewText is None
    assert (rows["b+c [1].csv", 1].FeedbackID, rows["b+c [1].csv", 1].CustomerID, rows["b+c [1].csv", 1].Rating) == ("6", "13", "1")
    bad = {key: row.record for key, row in rows.items() if row.problem}
    assert bad == {("day 1/a.csv", 2): "2,10,100", ("day 1/a.csv", 4): "4,11,100,fine,3,extra", ("b+c [1].csv", 2): "2,7,x,13"}
    assert all(rows[key][f] is None for key in bad for f in LANDING_FIELDS)


def test_a_folder_without_files_has_no_records(spark, scratch):
    assert read_feedback_csv(spark, scratch).collect() == []
