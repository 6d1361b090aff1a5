"""The ad platforms the pipeline knows, and how each one spells its payload fields.

Every platform lands the same envelope (id, synced_timestamp, raw_payload) but names the
four payload fields differently. A :class:`PlatformSpec` records those names so one
normalisation routine serves every platform.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PlatformSpec:
    """One ad platform: display name, description, raw table and payload field names."""

    name: str
    description: str
    raw_table: str
    staging_view: str
    id_field: str
    name_field: str
    cost_field: str
    date_field: str
    numeric_id: bool

    @property
    def fields(self) -> tuple[str, str, str, str]:
        """The four mapped payload fields: id, name, cost, date."""
        return (self.id_field, self.name_field, self.cost_field, self.date_field)


# Platform names and descriptions as they appear in dim_platforms, with each platform's
# payload field names (campaign id, campaign name, cost, spend date).
GOOGLE_ADS = PlatformSpec(
    name="Google Ads",
    description="Google Ads - Rede de Busca e Display",
    raw_table="raw_google_ads",
    staging_view="stg_google_ads",
    id_field="campaign_id",
    name_field="campaign_name",
    cost_field="cost",
    date_field="date",
    numeric_id=True,
)
FACEBOOK_ADS = PlatformSpec(
    name="Facebook Ads",
    description="Meta Platforms - Facebook e Instagram Ads",
    raw_table="raw_facebook_ads",
    staging_view="stg_facebook_ads",
    id_field="campaign_id",
    name_field="campaign_name",
    cost_field="amount_spent",
    date_field="spending_date",
    numeric_id=False,
)
TIKTOK_ADS = PlatformSpec(
    name="TikTok Ads",
    description="ByteDance - TikTok Ads Platform",
    raw_table="raw_tiktok_ads",
    staging_view="stg_tiktok_ads",
    id_field="camp_id",
    name_field="camp_name",
    cost_field="spend",
    date_field="stat_time",
    numeric_id=False,
)

PLATFORMS: tuple[PlatformSpec, ...] = (GOOGLE_ADS, FACEBOOK_ADS, TIKTOK_ADS)
PLATFORM_NAMES: tuple[str, ...] = tuple(p.name for p in PLATFORMS)


def spec_for_table(raw_table: str) -> PlatformSpec:
    """The spec whose raw table is ``raw_table``."""
    for spec in PLATFORMS:
        if spec.raw_table == raw_table:
            return spec
    raise KeyError(f"no platform lands into {raw_table!r}")
