"""Laws checked on generated inputs."""

import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimwatch.operators import messages as ops
from claimwatch.plans.messages import DEFAULT_TEMPLATE
from claimwatch.schemas import MESSAGES, RX_ORDERS

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

orders = st.lists(st.tuples(st.integers(0, 9_999_999_999),
                            st.from_regex(r"[A-Za-z]{1,12}", fullmatch=True),
                            st.integers(0, 10_000_000)), min_size=1, max_size=30)


@SETTINGS
@given(rows=orders)
def test_rendered_orders_parse_back(spark, rows):
    t0 = datetime(2026, 1, 1)
    data = [(i, t0 + timedelta(seconds=s), p, d, 1.0) for i, (p, d, s) in enumerate(rows)]
    rendered = ops.render_messages(spark.createDataFrame(data, RX_ORDERS), DEFAULT_TEMPLATE)
    got = {(r.msg_id, r.patient_id, r.drug, r.error) for r in ops.parse_prescriptions(rendered).collect()}
    assert got == {(i, f"{p:07d}", d, None) for i, (p, d, _) in enumerate(rows)}


def feed_form(segments: list[str], cuts: list[int]) -> str:
    """Write segments in the feed dialect, wrapping each segment at one cut point
    whose continuation cannot be read as a segment header."""
    lines = []
    for seg, cut in zip(segments, cuts):
        pos = 4 + cut % max(len(seg) - 4, 1)
        head, tail = seg[:pos], seg[pos:]
        if tail and not re.match(r"[A-Z][A-Z0-9]{2}(\||$)", tail):
            lines += [head, tail]
        else:
            lines.append(seg)
    return "\n".join(("|" if i == 0 else "       |") + line for i, line in enumerate(lines))


# Generated, made-up segments: a segment type and a few short fields.
field_text = st.from_regex(r"[a-z0-9 ^&~.]{0,8}", fullmatch=True)
segment = st.tuples(st.sampled_from(["PID", "RXE", "OBX", "NTE", "ZX1"]),
                    st.lists(field_text, min_size=1, max_size=5)).map(
    lambda t: "|".join([t[0], *t[1]]))


@SETTINGS
@given(segs=st.lists(segment, min_size=1, max_size=6),
       cuts=st.lists(st.integers(0, 1000), min_size=6, max_size=6))
def test_feed_dialect_gives_the_standard_segments(spark, segs, cuts):
    values = ["\r".join(segs), feed_form(segs, cuts), "\r\n".join(segs) + "\r\n"]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], MESSAGES)
    by_msg = {}
    for r in ops.message_segments(df).collect():
        by_msg.setdefault(r.msg_id, []).append((r.seg_pos, r.segment))
    expected = [(i + 1, s) for i, s in enumerate(segs)]
    assert sorted(by_msg[0]) == sorted(by_msg[1]) == sorted(by_msg[2]) == expected
