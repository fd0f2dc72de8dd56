"""Property tests: codec round trip and rollup totals."""

import base64
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casetrends import schemas

ints = st.one_of(st.none(), st.integers(min_value=-(2 ** 62), max_value=2 ** 62))
texts = st.one_of(st.none(), st.text(max_size=20))
days = st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2022, 12, 31))


@st.composite
def records(draw):
    rec = {name: draw(ints) for name in schemas.RECORD_INT_FIELDS}
    rec.update({name: draw(texts) for name in schemas.RECORD_TEXT_FIELDS})
    rec["date"] = draw(days).isoformat() + "T00:00:00.000Z"
    return rec


@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["A", "B", None]),
                          st.integers(1, 4), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=25))
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_rollup_keeps_totals_of_rows_with_a_state(spark, rows):
    from casetrends.operators.county import county_current
    from casetrends.operators.history import rollup_state_daily

    data = [(uid, 840, None, "c", state, None, 10, f"2021-04-0{d}", None, None, cases, 0,
             dt.datetime(2021, 5, 1, 0, 0, i)) for i, (uid, state, d, cases) in enumerate(rows)]
    current = county_current(spark.createDataFrame(data, schemas.COUNTY_REPORTS))
    history = rollup_state_daily(current)
    kept = [r for r in current.collect() if r["state"] is not None]
    total = sum(r["confirmed_daily"] or 0 for r in kept)
    assert sum(r["confirmed_daily"] for r in history.collect()) == total
    assert history.count() == len({(r["report_date"], r["state"]) for r in kept})
