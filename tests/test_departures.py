"""Repeated deliveries that differ, document types after comments, and packages that lose all their fields."""

from __future__ import annotations

import os
import shutil
from datetime import datetime
from dropdrain.operators import packages as pk

DAY = [datetime(2026, 1, day) for day in range(1, 6)]


def test_doctype_before_the_first_element(spark):
    bodies = {
        "plain": b"<!DOCTYPE r><r/>", "after comment": b"<!-- <note> --><!DOCTYPE r><r/>", "after instruction": b"<?x <y> ?>\n<!DOCTYPE r><r/>",
        "in element": b"<r><![CDATA[<!DOCTYPE r>]]></r>", "none": b"<?xml version='1.0'?><!-- c --><r/>",
    }
    latest = spark.createDataFrame([("b", k, v) for k, v in bodies.items()], "bucket string, key string, content binary")
    found = {r.key for r in pk.oversize_package_quarantine(latest).collect()}
    assert found == {"plain", "after comment", "after instruction"}
