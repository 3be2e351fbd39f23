"""Properties: results do not depend on partitioning, and the segment
forward fill equals a brute-force version on random snapshots."""

from __future__ import annotations

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from panier.functions.dates import add_months
from panier.operators.segments import household_segment_months
from panier.plans.context import LoyaltyRun
from panier.sources.schemas import HOUSEHOLD_SEGMENTS


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ticket_facts_do_not_depend_on_partitioning(spark, sf001, scratch):
    run = LoyaltyRun(spark, sf001)
    path = f"{scratch}/receipts"
    run.table("sale_receipts").repartition(13).write.parquet(path)
    reshuffled = LoyaltyRun(spark, sf001)
    reshuffled.sources.overrides["sale_receipts"] = path
    assert _rows(reshuffled.ticket_facts()) == _rows(run.ticket_facts())


# Made-up snapshots: (household, month index, food-style name or None, mixing name or None).
SNAPSHOT = st.tuples(
    st.integers(1, 3),
    st.integers(0, 5),
    st.sampled_from([None, "Gourmet x", "Budget y", "other"]),
    st.sampled_from([None, "Mixeur", "Mono-format"]),
)


def _brute_force(snapshots):
    """Labels per (household, month), then the last non-NULL label carried forward."""
    labels = {}
    for hh, m, style_name, mix in snapshots:
        key = (hh, m)
        cur = labels.setdefault(key, {"style": None, "mix": None})
        if style_name is not None:
            style = next((p for p in ("Bons plans", "Gourmet", "Budget", "Nutrition", "Pratique") if style_name.startswith(p)), None)
            if style is not None and (cur["style"] is None or style > cur["style"]):
                cur["style"] = style
        if mix is not None and (cur["mix"] is None or mix > cur["mix"]):
            cur["mix"] = mix
    out = {}
    for hh in {k[0] for k in labels}:
        last = {"style": None, "mix": None}
        for m in sorted(k[1] for k in labels if k[0] == hh):
            for c in ("style", "mix"):
                if labels[(hh, m)][c] is not None:
                    last[c] = labels[(hh, m)][c]
            out[(hh, m)] = (last["style"], last["mix"])
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(SNAPSHOT, min_size=1, max_size=12))
def test_forward_fill_matches_brute_force(spark, snapshots):
    rows = []
    for i, (hh, m, style_name, mix) in enumerate(snapshots):
        month = add_months(date(2024, 1, 1), m)
        if style_name is not None:
            rows.append((str(hh), f"F{i}", "FOOD_MLT", "1", style_name, month, None))
        if mix is not None:
            rows.append((str(hh), f"M{i}", "MIX_MLT", "1", mix, month, None))
    present = [s for s in snapshots if s[2] is not None or s[3] is not None]
    expected = _brute_force(present)
    df = household_segment_months(spark.createDataFrame(rows, HOUSEHOLD_SEGMENTS)) if rows else None
    got = {}
    if df is not None:
        for r in df.collect():
            m = (r["month"].year - 2024) * 12 + r["month"].month - 1
            got[(r["household_id"], m)] = (r["seg_style"], r["seg_mix"])
    assert got == expected
