"""Properties of the one-pass column measures: they agree with the exact
profile on any input, and neither depends on row order or partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeprofile.operators import profile

TEXT = st.one_of(
    st.none(),
    st.just(""),
    st.just(" "),
    st.from_regex(r"\A[0-9]{1,4}\Z"),
    st.from_regex(r"\A-?[0-9]\.[0-9]\Z"),
    st.text(alphabet="ab ٣ é", max_size=4),
)
ROWS = st.lists(st.tuples(TEXT, TEXT), min_size=0, max_size=25)


def _by_column(df, columns):
    return {r["ColumnName"]: tuple(r[c] for c in columns) for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=4))
def test_one_pass_measures_agree_with_the_exact_profile(spark, rows, parts):
    df = spark.createDataFrame(rows, "a string, b string").repartition(parts)
    exact = _by_column(
        profile.column_profile(df),
        ["RecordCount", "NullValues", "EmptyStrings", "MaxLength", "PercentFill", "PercentNumeric", "PercentMissing"],
    )
    counts = _by_column(profile.null_empty_counts(df), ["RecordCount", "NullValues", "EmptyStrings"])
    lengths = _by_column(profile.max_lengths(df), ["MaxLength"])
    pct = _by_column(profile.fill_percentages(df), ["PercentFill", "PercentNumeric", "PercentMissing"])
    digits = _by_column(profile.digit_counts(df), ["DigitValues"])
    for name in ("a", "b"):
        assert counts[name] == exact[name][:3]
        assert lengths[name] == exact[name][3:4]
        assert pct[name] == exact[name][4:]
        values = [r[0 if name == "a" else 1] for r in rows]
        assert digits[name] == (sum(1 for v in values if v is not None and v != "" and all(c.isdecimal() for c in v)),)


QUALITY_ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.just(""), st.sampled_from(["a", "b"])),
        st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5])),
        st.one_of(st.none(), st.integers(min_value=0, max_value=2)),
    ),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=QUALITY_ROWS, parts=st.integers(min_value=1, max_value=4))
def test_one_pass_missing_cells_agree_with_the_row_groups(spark, rows, parts):
    from lakeprofile.operators import quality

    df = spark.createDataFrame(rows, "s string, d double, i int").repartition(parts)
    one = quality.missing_cells(df).first()
    grouped = quality.quality_counts(df).first()
    expected = sum(
        (s is None or s == "") + (d is None or d != d) + (i is None) for s, d, i in rows
    )
    assert one["missing"] == grouped["missing"] == expected
    assert one["rows"] == grouped["rows"] == len(rows)
    distinct = {(s, "nan" if d is not None and d != d else d, i) for s, d, i in rows}
    assert grouped["duplicates"] == len(rows) - len(distinct)
