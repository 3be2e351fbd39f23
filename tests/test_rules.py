"""Business rules on small made-up rows, one branch at a time."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from panier.operators.cells import customer_label_of
from panier.operators.segments import household_segment_months
from panier.operators.stores import store_format_class
from panier.operators.tickets import activity_chain_of, channel_of, ticket_measures
from panier.sources.schemas import HOUSEHOLD_SEGMENTS


def test_store_format_classes(spark):
    rows = [("HYPERMARCHES",), ("SUPERMARCHES CONTACT",), ("PROXIMITE URBAINE",), ("hypermarches",), ("ENTREPOT",), (None,)]
    df = spark.createDataFrame(rows, "format string").select(store_format_class(F.col("format")).alias("c"))
    assert [r["c"] for r in df.collect()] == ["1- HYPER", "2- MARKET", "3- PROXI", "4- DRIVE", "4- DRIVE", "4- DRIVE"]


def test_channel_rules_in_order(spark):
    schema = "pointOfSaleCode string, deliveryChainTypeKey string, recordSource string, businessServiceName string, store_format string"
    cases = [
        (("99", "HYP", "TRD", "CAISSE", "1- HYPER"), "4- DRIVE", "SUP"),
        (("95", "SUP", "WEB", "CAISSE", "2- MARKET"), "4- DRIVE", "SUP"),
        (("1", "HYP", "VJ", "CAISSE", "1- HYPER"), "4- DRIVE", "SUP"),
        (("1", "ECM", "MKP", "CAISSE", "1- HYPER"), "4- DRIVE", "ECM"),
        (("99", "HYP", "TRD", "CLCV", "1- HYPER"), "5- CLCV", "SUP"),
        (("5", "HYP", "TRD", "CAISSE", "1- HYPER"), "1- HYPER", "HYP"),
        (("199", "HYP", "TRD", "CAISSE", "1- HYPER"), "6- AUTRES", "HYP"),
        (("98", "SUP", "TRD", "CAISSE", "2- MARKET"), "6- AUTRES", "SUP"),
        (("98", "PRX", "TRD", "CAISSE", "3- PROXI"), "3- PROXI", "PRX"),
        (("5", "PRX", "TRD", None, "3- PROXI"), "6- AUTRES", "PRX"),
        (("5", None, "TRD", "CAISSE", "4- DRIVE"), "6- AUTRES", None),
        ((None, "HYP", "TRD", "CAISSE", "1- HYPER"), "6- AUTRES", "HYP"),
    ]
    df = spark.createDataFrame([c[0] for c in cases], schema)
    got = df.select(channel_of().alias("ch"), activity_chain_of().alias("chain")).collect()
    assert [(r["ch"], r["chain"]) for r in got] == [(c[1], c[2]) for c in cases]


def test_units_sign_by_scope(spark):
    schema = (
        "ticket_id string, day date, loyaltyCardKey string, channel string, store string, region string, "
        "store_gln string, pointOfSaleCode string, saleTransactionOperationalKey string, amount decimal(18,4), "
        "quantity decimal(18,4), reward_now decimal(18,4), reward_deferred decimal(18,4), is_own boolean, is_food boolean"
    )
    d = date(2024, 1, 1)
    lines = [
        (Decimal("10"), Decimal("2"), True),  # sale: +2 everywhere
        (Decimal("-5"), Decimal("1"), True),  # return: -1 everywhere
        (Decimal("0"), Decimal("3"), True),  # zero amount: +3 in all, 0 in scope
        (Decimal("4"), Decimal("-2"), True),  # negative quantity: -2 in all, 0 in scope
        (None, Decimal("1"), False),  # unknown amount, out of scope
    ]
    rows = [("T", d, None, "1- HYPER", "S", "R", "G", "1", "ABC12XYZ", a, q, None, None, own, False) for a, q, own in lines]
    out = ticket_measures(spark.createDataFrame(rows, schema)).first()
    assert out["units"] == Decimal("3")  # 2 - 1 + 3 - 2 + 1
    assert out["units_own"] == Decimal("1")  # 2 - 1 + 0 + 0
    assert out["revenue"] == Decimal("9")
    assert out["revenue_own"] == Decimal("9")
    # No line is food, and lines outside a scope add 0 to it.
    assert out["revenue_food"] == 0 and out["units_food"] == 0 and out["revenue_food_own"] == 0
    # The only own-brand line has no amount, so there is nothing to sum.
    unknown = ticket_measures(spark.createDataFrame([("U", *rows[0][1:9], None, Decimal("1"), None, None, True, False)], schema)).first()
    assert unknown["revenue_own"] is None and unknown["revenue_food"] == 0
    assert out["till_trx_id"] == "12"


def test_ticket_sums_are_whole_numbers_until_they_are_complete(spark):
    schema = (
        "ticket_id string, day date, loyaltyCardKey string, channel string, store string, region string, "
        "store_gln string, pointOfSaleCode string, saleTransactionOperationalKey string, amount decimal(18,4), "
        "quantity decimal(18,4), reward_now decimal(18,4), reward_deferred decimal(18,4), is_own boolean, is_food boolean"
    )
    amounts = ["90000000000000.0001", "0.0002", "-0.0004"]
    lines = [("T", date(2024, 1, 1), None, "C", "S", "R", "G", "1", "ABC12", Decimal(a), Decimal("1"), None, None, True, True) for a in amounts]
    out = ticket_measures(spark.createDataFrame(lines, schema))
    assert out.first()["revenue"] == Decimal("89999999999999.9999")
    # Sums of decimals carry a flag of this name beside each of them.
    assert "isEmpty" not in out._jdf.queryExecution().executedPlan().toString()


def test_segment_labels_and_forward_fill(spark):
    ctx = lambda s02, s35: [("SCORE_02", s02), ("SCORE_35", s35), ("NB_PERS", "x")]
    rows = [
        ("7", "S1", "FOOD_MLT", "1", "Bons plans et promotions", date(2024, 1, 1), None),
        ("7", "S2", "LSCRF_MLT", "1", "Familles", date(2024, 1, 1), ctx("0.5", "0")),
        ("000000000007", "S3", "STRUCT_MLT", "6", "Mensuels", date(2024, 1, 1), None),
        ("7", "S4", "MIX_MLT", "1", "Mixeur", date(2024, 2, 1), None),
        ("7", "S2", "LSCRF_MLT", "1", "Familles", date(2024, 3, 1), ctx("0", "0")),
        ("7", "S5", "LSCRF_MLT", "1", "Familles", date(2024, 4, 1), None),
        ("7", "S6", "FOOD_MLT", "7", " Budget famille", date(2024, 4, 1), None),
        ("8", "S7", "STRUCT_MLT", "9", "Perdus", date(2024, 1, 1), []),
    ]
    rows = [(h, s, t, c, n, m, None if x is None else [{"contextCode": k, "contextValue": v} for k, v in x]) for h, s, t, c, n, m, x in rows]
    out = {
        (r["household_id"], r["month"]): r
        for r in household_segment_months(spark.createDataFrame(rows, HOUSEHOLD_SEGMENTS)).collect()
    }
    jan, feb, mar, apr = (out[(7, date(2024, m, 1))] for m in (1, 2, 3, 4))
    assert (jan["seg_style"], jan["seg_lifestage"], jan["seg_rhythm"], jan["seg_mix"]) == (
        "Bons plans",
        "1. Familles -5ans",
        "Mensuels",
        None,
    )
    assert (feb["seg_style"], feb["seg_lifestage"], feb["seg_mix"]) == ("Bons plans", "1. Familles -5ans", "Mixeur")
    assert mar["seg_lifestage"] == "2. Familles +5ans"
    # Code 1 with no context element has no label; the earlier one carries on.
    assert apr["seg_lifestage"] == "2. Familles +5ans"
    # A name starting with a blank matches no style; the earlier style carries on.
    assert apr["seg_style"] == "Bons plans"
    assert out[(8, date(2024, 1, 1))]["seg_rhythm"] is None


def test_customer_labels(spark):
    df = spark.createDataFrame(
        [(1, 0, "Bons plans", "1. Familles -5ans", "Aucun"), (0, 1, "Gourmet", "Aucun", "Mensuels")],
        "is_club int, seg_mix int, seg_style string, seg_lifestage string, seg_rhythm string",
    )
    got = df.select(
        customer_label_of("is_club", F.col("is_club")).alias("club"),
        customer_label_of("seg_mix", F.col("seg_mix")).alias("mix"),
        customer_label_of("seg_style", F.col("seg_style")).alias("style"),
        customer_label_of("seg_lifestage", F.col("seg_lifestage")).alias("life"),
        customer_label_of("seg_rhythm", F.col("seg_rhythm")).alias("rhythm"),
        customer_label_of("seg_lifestage", F.col("seg_lifestage"), compat=True).alias("life_compat"),
        customer_label_of("seg_rhythm", F.col("seg_rhythm"), compat=True).alias("rhythm_compat"),
    ).collect()
    assert tuple(got[0]) == ("Prime", "Mixeur-Non", "Consostyle-BonPlans", "Lifestage-Familles -5ans", "Struct-Aucun", "TOUS", "Struct-Aucun")
    assert tuple(got[1]) == (None, "Mixeur-Oui", "Consostyle-Gourmet", "Lifestage-Aucun", "Struct-Mensuels", "Lifestage-Aucun", "TOUS")


def test_reporting_dates_on_leap_day():
    from panier.functions.dates import reporting_dates

    rd = reporting_dates(date(2024, 2, 29))
    assert (rd.year_start, rd.last_month_start, rd.last_month_end) == (date(2024, 1, 1), date(2024, 1, 1), date(2024, 1, 31))
    assert (rd.year_start_py, rd.last_month_end_py, rd.last_month_end_ppy) == (date(2023, 1, 1), date(2023, 1, 31), date(2022, 1, 31))


def test_reporting_dates_as_columns_after_a_leap_year(spark):
    from panier.functions.dates import with_reporting_dates

    row = with_reporting_dates(spark.range(1), date(2025, 3, 10)).first()
    assert (row["last_month_start_py"], row["last_month_end"], row["last_month_end_py"]) == (date(2024, 2, 1), date(2025, 2, 28), date(2024, 2, 28))


def test_overlapping_activity_rows_are_paired_once(spark):
    """Open-ended and repeated rows, rows that only touch, and equal intervals."""
    from panier.operators.quality import activity_interval_overlaps

    day = date.fromisoformat
    open_end = day("9999-12-31")
    spans = [
        (day("2020-05-01"), open_end, True), (day("2020-05-01"), open_end, None), (day("2023-01-01"), day("2023-01-01"), False),
        (day("2023-01-01"), day("2023-01-01"), False), (day("2019-01-01"), day("2020-04-30"), True), (day("2024-02-01"), day("2024-01-01"), True), (None, open_end, True),
    ]
    rows = [("c", "d", *s) for s in spans] + [("c", "other", *spans[0])]
    schema = "chainTypeKey string, departmentKey string, beginDate date, endDate date, peripheralActivityFlag boolean"
    got = activity_interval_overlaps(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.flag_a), str(r.flag_b), r.begin_b.year, r.overlap_days > 1) for r in got) == [
        ("None", "False", 2023, False), ("True", "False", 2023, False), ("True", "None", 2020, True),
    ]
