"""Business rules of the loyalty report, kept in one frozen dataclass.

Every code list, label and threshold that the jobs depend on lives here, so a
data team can read the whole rulebook in one place and override a value for a
run without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Rules:
    # Store format class: the first substring of `format` that matches gives the
    # class; anything else, NULL included, is the drive class.
    format_classes: tuple[tuple[str, str], ...] = (
        ("HYPERMARCHES", "1- HYPER"),
        ("SUPERMARCHES", "2- MARKET"),
        ("PROXIMITE", "3- PROXI"),
    )
    format_default: str = "4- DRIVE"

    # Identifier types spread into store columns, as (type code, column).
    identifier_columns: tuple[tuple[str, str], ...] = (
        ("ANABEL", "anabel"),
        ("GLN", "gln"),
        ("PPSF", "fin_key"),
        ("WLEC", "site_key"),
        ("SYCRON_CODE", "syc_key"),
    )

    # Sales channels, in the order the rules are tried.
    channel_drive: str = "4- DRIVE"
    channel_hyper: str = "1- HYPER"
    channel_market: str = "2- MARKET"
    channel_proxi: str = "3- PROXI"
    channel_clcv: str = "5- CLCV"
    channel_other: str = "6- AUTRES"
    # Click-and-collect service name.
    service_clcv: str = "CLCV"
    # Tills excluded from each store format's own channel.
    hyper_excluded_tills: tuple[str, ...] = ("199", "106", "92", "91")
    market_excluded_tills: tuple[str, ...] = ("98", "97", "92", "91", "96", "82", "83")
    proxi_excluded_tills: tuple[str, ...] = ("97", "92", "91", "96", "82", "83")
    # Drive receipts: till 99; till 95 on chain SUP; till 1 from source VJ or chain ECM.
    drive_till: str = "99"
    drive_till_sup: str = "95"
    drive_till_web: str = "1"
    drive_chain_sup: str = "SUP"
    drive_source_web: str = "VJ"
    drive_chain_ecm: str = "ECM"
    # Activity lookups of drive receipts from these sources use chain SUP.
    drive_activity_sources: tuple[str, ...] = ("VJ", "TRD")
    drive_activity_chain: str = "SUP"

    # Sale lines kept by the ticket load.
    normal_line_type: str = "N"
    # Own brand and food product attributes.
    own_brand_type: str = "C"
    food_hyp_sectors: tuple[str, ...] = ("1", "2")
    food_sectors: tuple[str, ...] = ("CAP05", "CAP04", "CAP99", "CAP02")

    # Card register: valid household links.
    household_link_source: str = "8"
    # Online person links and their default card.
    online_link_source: str = "0"
    app_identified_status: str = "identified"

    # Paid-membership subscriptions and their look-back in months.
    subscription_prefix: str = "CPLUS"
    subscription_lookback_months: int = 25

    # Clubs.
    club_excluded: tuple[str, ...] = ("CLUB_BEBE", "CLUB_PETFOOD")
    club_since: date = date(2019, 2, 11)
    open_end_date: date = date(9999, 12, 31)

    # Segment snapshots used from this month on.
    segments_since: date = date(2021, 10, 1)
    seg_food: str = "FOOD_MLT"
    seg_mix: str = "MIX_MLT"
    seg_mix_online: str = "MIX_ECOM"
    seg_rhythm: str = "STRUCT_MLT"
    seg_lifestage: str = "LSCRF_MLT"
    # Food-style labels: the segment name's prefix.
    style_prefixes: tuple[str, ...] = ("Bons plans", "Gourmet", "Budget", "Nutrition", "Pratique")
    # Visit-rhythm labels by segment code.
    rhythm_labels: tuple[tuple[str, str], ...] = (
        ("1", "Nouveaux-Réactivés"),
        ("2", "Nouveaux-Réactivés"),
        ("3", "Nouveaux-Réactivés"),
        ("4", "Nouveaux-Réactivés"),
        ("5", "Irréguliers"),
        ("6", "Mensuels"),
        ("7", "Bi-Mensuels"),
        ("8", "Hebdomadaires"),
    )
    # Life-stage labels: code 1 splits on the two child scores.
    lifestage_young_children: str = "1. Familles -5ans"
    lifestage_older_children: str = "2. Familles +5ans"
    lifestage_no_children: tuple[tuple[str, str], ...] = (
        ("2", "3. Sans enfants -65ans"),
        ("3", "3. Sans enfants -65ans"),
        ("4", "3. Sans enfants -65ans"),
        ("5", "4. Sans enfants +65ans"),
    )
    score_codes: tuple[str, str] = ("SCORE_02", "SCORE_35")
    mixer_label: str = "Mixeur"
    no_segment: str = "Aucun"

    # Report labels.
    all_channels: str = "0- GROUPE"
    all_regions: str = "TOUTES"
    all_stores: str = "TOUS"
    unknown_value: str = "INCONNU"
    all_customers: str = "TOUS"
    month_prefix: str = "M-"
    period_ytd: str = "CAD"
    period_r12: str = "CAM"
    flag_labels: tuple[tuple[str, str], ...] = (
        ("is_club", "Prime"),
        ("is_app", "AppUser"),
        ("is_pass", "Pass"),
        ("is_subscriber", "Abonnes"),
    )
    mix_labels: tuple[tuple[str, str, str], ...] = (
        ("seg_mix", "Mixeur-Oui", "Mixeur-Non"),
        ("seg_mix_online", "Mixeur-Ecom-Oui", "Mixeur-Ecom-Non"),
    )
    style_label_prefix: str = "Consostyle-"
    lifestage_label_prefix: str = "Lifestage-"
    rhythm_label_prefix: str = "Struct-"
    # The food style spelled differently in labels.
    style_label_renames: tuple[tuple[str, str], ...] = (("Bons plans", "BonPlans"),)

    # Tables written by the refresh jobs expire after this many days.
    table_ttl_days: int = 40
    # Sketch precision (log2 of buckets) for mergeable distinct counts.
    sketch_lg_k: int = 15

    excluded_locations: tuple[str, ...] = field(default_factory=tuple)


DEFAULT_RULES = Rules()

# Customer attribute columns of the monthly cells, in report order.
ATTRIBUTE_COLUMNS: tuple[str, ...] = (
    "is_club",
    "is_app",
    "is_subscriber",
    "is_pass",
    "seg_style",
    "seg_lifestage",
    "seg_rhythm",
    "seg_mix",
    "seg_mix_online",
)

# Additive measures of a cell, in report order.
CELL_MEASURES: tuple[str, ...] = (
    "tickets_all",
    "revenue_all",
    "tickets",
    "revenue",
    "revenue_own",
    "revenue_food",
    "revenue_food_own",
    "units",
    "units_own",
    "units_food",
    "units_food_own",
    "reward_now",
    "reward_deferred",
)

# Decimal measures of a ticket fact.
TICKET_MEASURES: tuple[str, ...] = (
    "revenue",
    "units",
    "revenue_own",
    "units_own",
    "revenue_food",
    "units_food",
    "revenue_food_own",
    "units_food_own",
    "reward_now",
    "reward_deferred",
)
