"""Generated payloads: the Spark decoder agrees with the plain-Python one on each."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.sources import decode
from tests import brute_force
from tests.messages import BASE_TIME, frame

FIELDS = brute_force.FIELDS

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
number = st.one_of(
    st.integers(min_value=-1000, max_value=100000),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False).map(str),
    st.sampled_from(["12.50", "2.9", " 7 ", "1e3", "abc", "", "-0.5"]),
    st.none(),
    st.booleans(),
)
when = st.one_of(
    st.sampled_from([
        "2025-01-31T10:00:00.123456+0000", "2024-12-31T23:59:59.999999+0000", "2025-02-01T01:00:00+0200",
        "2025-06-30T23:30:00.5-0700", "2025-01-01T00:00:00Z", "2025-03-01T12:00:00.123+05:30",
        "yesterday", "31/01/2025 10:00", "", "2025-02-30T10:00:00+0000", "2025-01-31T10:00:00",
    ]),
    st.integers(min_value=1_600_000_000_000, max_value=1_800_000_000_000),
    st.none(),
)
value_of = {
    "productPrice": number, "productQuantity": number, "totalAmount": number, "transactionDate": when,
    "transactionId": st.one_of(text, st.integers(0, 10**9), st.none()),
    "productCategory": st.one_of(text, st.none()),
}


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object"] * 8 + ["broken", "array", "null", "scalar"]))
    body = {}
    for name in FIELDS:
        if draw(st.booleans()) or name in ("transactionId", "productCategory", "transactionDate"):
            if draw(st.integers(0, 9)) == 0:
                continue
            body[name] = draw(value_of.get(name, st.one_of(text, st.none())))
    if draw(st.integers(0, 14)) == 0:
        body["couponCode"] = "X1"
    keys = list(body)
    order = draw(st.permutations(keys)) if keys else []
    ordered = {k: body[k] for k in order}
    encoded = json.dumps(ordered, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 2])))
    if kind == "broken":
        return encoded[: max(1, len(encoded) // 2)]
    if kind == "array":
        return "[" + encoded + "]"
    if kind == "null":
        return "null"
    if kind == "scalar":
        return draw(st.sampled_from(["42", '"text"', "true"]))
    return encoded


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=40, max_size=80))
def test_generated_payloads_decode_like_plain_python(spark, values):
    rows = [(i, "k", v, BASE_TIME) for i, v in enumerate(values)]
    got = {r.seq: r for r in decode.decode_messages(frame(spark, rows)).collect()}
    for i, value in enumerate(values):
        status, expected = brute_force.decode(value)
        row = got[i]
        assert row.status == status, (value, row.reason)
        if status == "accepted":
            for column, want in expected.items():
                assert getattr(row, column) == want, (value, column)
