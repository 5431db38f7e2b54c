"""Values of summaries, catalog listings, foreign keys and written tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from lakeprofile.operators import rdbms
from lakeprofile.plans import  profiling
from tests.helpers import duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_describe_summarises_every_column(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.summary: r for r in profiling.profile_describe(spark, folder).collect()}
    assert list(got) == ["count", "mean", "stddev", "min", "max"]
    con = duck(folder)
    for name in spark.read.parquet(f"{folder}/purchases.parquet").columns:
        number = f'try_cast(trim("{name}") AS DOUBLE)'
        want = con.execute(f'SELECT count("{name}"), avg({number}), stddev_samp({number}), min("{name}"), max("{name}") FROM purchases').fetchone()
        assert (int(got["count"][name]), got["min"][name], got["max"][name]) == (want[0], want[3], want[4])
        for row, value in (("mean", want[1]), ("stddev", want[2])):
            found = got[row][name]
            # A column may hold the text NaN, which counts as a number.
            assert found == value or math.isclose(float(found), value, rel_tol=1e-9) or (math.isnan(float(found)) and math.isnan(value))


def test_a_foreign_key_refers_to_the_key_over_the_same_columns(spark):
    # Made-up dictionary: table "line" refers to two columns of "doc", which has three keys.
    constraint = "CONSTRAINT_SCHEMA string, CONSTRAINT_NAME string, TABLE_SCHEMA string, TABLE_NAME string, CONSTRAINT_TYPE string"
    usage = (
        "CONSTRAINT_CATALOG string, CONSTRAINT_SCHEMA string, CONSTRAINT_NAME string, TABLE_SCHEMA string, TABLE_NAME string, COLUMN_NAME string, "
        "ORDINAL_POSITION int, REFERENCED_TABLE_SCHEMA string, REFERENCED_TABLE_NAME string, REFERENCED_COLUMN_NAME string"
    )
    key = lambda name, column, place: ("def", "shop", name, "shop", "doc", column, place, None, None, None)
    refer = lambda name, column, place, to: ("def", "shop", name, "shop", "line", column, place, "shop", "doc", to)
    views = {
        "TABLE_CONSTRAINTS": spark.createDataFrame(
            [
                ("shop", "PRIMARY", "shop", "doc", "PRIMARY KEY"),
                ("shop", "by_year", "shop", "doc", "UNIQUE"),
                ("shop", "by_number", "shop", "doc", "UNIQUE"),
                ("shop", "to_doc", "shop", "line", "FOREIGN KEY"),
                ("shop", "to_id", "shop", "line", "FOREIGN KEY"),
                ("shop", "to_nothing", "shop", "line", "FOREIGN KEY"),
            ],
            constraint,
        ),
        "KEY_COLUMN_USAGE": spark.createDataFrame(
            [
                key("PRIMARY", "id", 1),
                key("by_year", "year", 1),
                key("by_year", "number", 2),
                key("by_number", "number", 1),
                key("by_number", "year", 2),
                refer("to_doc", "doc_number", 2, "number"),
                refer("to_doc", "doc_year", 1, "year"),
                refer("to_id", "doc_id", 1, "id"),
                refer("to_nothing", "doc_year", 1, "year"),
            ],
            usage,
        ),
    }
    got = {r.CONSTRAINT_NAME: r for r in rdbms.foreign_keys(views.__getitem__).collect()}
    assert {k: r.UNIQUE_CONSTRAINT_NAME for k, r in got.items()} == {"to_doc": "by_year", "to_id": "PRIMARY", "to_nothing": None}
    assert {(r.CONSTRAINT_CATALOG, r.CONSTRAINT_SCHEMA, r.TABLE_NAME, r.REFERENCED_TABLE_NAME) for r in got.values()} == {("def", "shop", "line", "doc")}
