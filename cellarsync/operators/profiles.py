"""Rule sets for one reconciliation run.

The same catalog can be reconciled under three rule sets that differ in how
cells are read, in which order validation and deduplication run, which rows
feed the price statistics and which rule marks a product premium:

``RANKED``      validate then deduplicate; per SKU the published row with the
                most sales wins; statistics over positive prices with the
                population deviation; premium needs both the z-score and the
                interquartile rule.
``FIRST_SEEN``  deduplicate before validating, so the first row of a key wins
                even when it is unusable; whitespace of any kind is trimmed and
                ``'nan'`` in any case is null; counts keep fractions; zero
                prices enter the statistics.
``AUDITED``     as ``RANKED`` for ERP and links; web keys are trimmed of all
                whitespace and more placeholder tokens are null, status is
                compared untrimmed, sales keep fractions; negative prices and
                sales stay in revenue; sample deviation over every price; the
                z-score rule alone marks premium.
"""

from __future__ import annotations

from dataclasses import dataclass

from cellarsync.functions.text import PYTHON_STRIP, RAW, SQL_TRIM, WHITESPACE, TextRule


@dataclass(frozen=True)
class Profile:
    name: str
    erp_text: TextRule = SQL_TRIM
    link_text: TextRule = SQL_TRIM
    web_key_text: TextRule = SQL_TRIM  # sku and post_title
    web_type_text: TextRule = SQL_TRIM  # post_type
    web_status_text: TextRule = SQL_TRIM  # post_status
    web_other_text: TextRule = SQL_TRIM  # numeric web cells
    dedup_before_validate: bool = False
    web_survivor_ranked: bool = True  # published, then most sales
    fractional_counts_erp: bool = False
    fractional_sales: bool = False
    keep_negative_revenue: bool = False
    stats_prices: str = "positive"  # positive | non_negative | any
    ddof: int = 0
    premium_needs_fence: bool = True
    coerce_dates: bool = False  # post_date and post_modified read as timestamps
    z_threshold: float = 2.0
    iqr_k: float = 1.5


RANKED = Profile(name="ranked")

FIRST_SEEN = Profile(
    name="first_seen",
    erp_text=PYTHON_STRIP,
    link_text=PYTHON_STRIP,
    web_key_text=PYTHON_STRIP,
    web_type_text=PYTHON_STRIP,
    web_status_text=PYTHON_STRIP,
    web_other_text=PYTHON_STRIP,
    dedup_before_validate=True,
    web_survivor_ranked=False,
    fractional_counts_erp=True,
    fractional_sales=True,
    stats_prices="non_negative",
    coerce_dates=True,
)

# Placeholder tokens that the audited rules treat as a missing SKU or title.
AUDITED_KEY_TOKENS = ("", "nan", "None", "<NA>")

AUDITED = Profile(
    name="audited",
    web_key_text=TextRule(trim=WHITESPACE, null_tokens=AUDITED_KEY_TOKENS),
    web_type_text=TextRule(trim=WHITESPACE, null_tokens=("",)),
    web_status_text=RAW,
    fractional_sales=True,
    keep_negative_revenue=True,
    stats_prices="any",
    ddof=1,
    premium_needs_fence=False,
)

PROFILES = {p.name: p for p in (RANKED, FIRST_SEEN, AUDITED)}
