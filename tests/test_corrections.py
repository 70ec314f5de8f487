"""Withdrawn files, erased customers and refreshed contacts: what is stored afterwards, and after later loads."""

from __future__ import annotations

import os

from voxstar.plans import corrections, star_store
from voxstar.sources.tables import read_landing


def _rows(df):
    return sorted(map(str, df.collect()))


def test_refreshing_contacts_again_changes_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    star_store.create_star_store(spark, scratch, folder)
    first = _rows(corrections.refresh_contacts(spark, read_landing(spark, folder), scratch))
    assert _rows(corrections.refresh_contacts(spark, read_landing(spark, folder), scratch)) == first
