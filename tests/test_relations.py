"""Join candidates on small tables: exact limits, odd values and repeated rows."""

from __future__ import annotations

from lakeprofile.operators.relations import WORD, join_candidates


def found(tables) -> dict:
    return {(r.TableName, r.ColumnName, r.KeyTable, r.KeyColumn): (r.DistinctValues, r.MatchedValues, r.MatchedPercent, r.UsedPercent) for r in join_candidates(tables).collect()}


def column(spark, values, name, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"`{name}` {kind}")


def test_both_limits_are_met_when_reached_exactly(spark):
    keys = column(spark, range(20), "id", "int")
    tables = {
        "keys": keys,
        # 9 of 10 values are keys, but only 9 of 20 keys are used.
        "few": column(spark, ["x", *map(str, range(9))], "ref"),
        # 10 of 11 values, 10 of 20 keys.
        "enough": column(spark, ["x", *map(str, range(10))], "ref"),
        # 18 of 20 values: exactly nine tenths.
        "tenths": column(spark, ["x", "y", *map(str, range(18))], "ref"),
        "short": column(spark, ["x", "y", "z", *map(str, range(18))], "ref"),
    }
    to_keys = {table: values for (table, _, key, _), values in found(tables).items() if key == "keys"}
    assert to_keys == {"enough": (11, 10, 10 / 11 * 100, 50.0), "tenths": (20, 18, 90.0, 90.0)}


def test_values_compare_as_trimmed_text_and_keys_have_every_row(spark):
    tables = {
        "keys": column(spark, [1, 2, 3], "id", "long"),
        "texts": column(spark, [" 1", "2  ", "3", "3", "", "  ", None], "a b.c"),
        "tabs": column(spark, ["1\t", "2\t", "3\t"], "id"),
        "gaps": column(spark, ["1", "2", "3", None], "id"),
        "twice": column(spark, ["1", " 1", "2", "3"], "id"),
        "other": column(spark, [1.0, 2.0, 3.0], "id", "double"),
        "empty": column(spark, [], "id"),
    }
    assert {k[:3] for k in found(tables)} == {("texts", "a b.c", "keys"), ("gaps", "id", "keys"), ("twice", "id", "keys")}
    before = found(tables)
    tables["texts"] = tables["texts"].union(tables["texts"])
    assert found(tables) == before


def test_more_columns_than_bits_in_a_number(spark):
    wide = spark.range(4).selectExpr(*[f"id + {100 * i} AS c{i}" for i in range(2 * WORD + 3)])
    last = column(spark, [100 * (2 * WORD + 2) + i for i in range(4)], "ref", "int")
    assert ("last", "ref", "wide", f"c{2 * WORD + 2}") in found({"wide": wide, "last": last})


def test_tables_without_such_columns_give_no_rows(spark):
    assert join_candidates({"a": column(spark, [1.5], "x", "double")}).count() == 0
