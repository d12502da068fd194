from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import frame, make_purchase
from tillbook.params import Period, parse_date, parse_scale
from tillbook.plans import dashboard


@pytest.mark.parametrize(
    "text",
    ["2023-02-30", "2023-1-1", "20230101", " 2023-01-01", "٢٠٢٣-٠١-٠١", "", None],
)
def test_parse_date_rejects_invalid_iso_dates(text):
    with pytest.raises(ValueError, match="run date must be a real date"):
        parse_date(text, "run date")


def test_parse_scale_is_case_insensitive():
    assert parse_scale("Quarter") == "quarter"


@pytest.mark.parametrize(
    "selectors", [{"start": "2024-01-01"}, {"end": "soon"}, {"scale": "month'"}]
)
def test_invalid_selectors_raise_before_spark_is_used(selectors):
    with pytest.raises(ValueError):
        dashboard.abc_xyz(None, "nowhere", **selectors)


@settings(database=None, deadline=None)
@given(st.dates(date(2020, 1, 1), date(2021, 1, 1)), st.integers(1, 400))
def test_period_split_has_no_gaps_or_overlaps(end, days):
    period = Period(date(2020, 1, 1), end)
    chunks = period.split(days)
    assert (chunks[0].start, chunks[-1].end) == (period.start, period.end)
    assert all(
        (later.start - earlier.end).days == 1
        for earlier, later in zip(chunks, chunks[1:])
    )
    assert max(chunk.days for chunk in chunks) <= days


def test_period_filter_includes_full_start_and_end_days(spark):
    timestamps = [
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
    ]
    filtered_df = Period.year(2023).filter(
        frame(spark, [make_purchase(timestamp) for timestamp in timestamps])
    )
    assert sorted(row.id for row in filtered_df.collect()) == [2, 3]
