"""Tunable parameters of the ride-inference pipeline, gathered in one frozen object.

Every constant an agency might change (fare, thresholds, radii, look-back windows, rule toggles)
lives here with its default, so a job is reproducible from its inputs and one config value.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RideConfig:
    # Service day and networks.
    cutoff_hour: int = 4
    home_network: int = 33
    # Cash fare conversion.
    fare: str = "3.50"
    fare_threshold: str = "1.65"
    cash_rounding: str = "threshold"
    group_product: str = "GR15"
    group_riders: int = 6
    # Tap sequencing.
    journey_window: int = 5400
    chain_gap: int = 12
    # Trip matching.
    match_lead: int = 300
    route_only_lead: int = 600
    donor_first_lead: int = 1200
    donor_any_lead: int = 900
    donor_last_lag: int = 900
    extra_routes: tuple[int, int] = (500, 699)
    extra_weekday: int = 5
    extra_window: tuple[int, int] = (43200, 50400)
    # Boarding.
    shuttle_routes: tuple[int, ...] = (45,)
    observed_slack: int = 15
    nearest_lead: int = 40
    departure_lead: int = 900
    block_lead: int = 20
    history_days: int = 21
    history_tol: int = 600
    include_unlocated: bool = True
    terminal_correction: bool = False
    # Alighting.
    alight_radius: int = 500
    twin_radius: int = 100
    metro_lead: int = 600
    bus_lead: int = 500
    minimum_ride: int = 300
    alight_check: str = "downstream"
    next_day_alighting: bool = False
    recursive_history: bool = False
    # Settling and publication. A day with an empty feed (cash, card, dispatch, observed trips or
    # observed stops) is not processed when ``complete_days_only`` is set.
    settle_days: int = 15
    complete_days_only: bool = True
    # Physical layout: width of the time buckets that split interval joins and device scans.
    bucket_sec: int = 3600
    school_breaks: tuple[str, ...] = field(default_factory=tuple)

    def with_(self, **changes) -> "RideConfig":
        return replace(self, **changes)


DEFAULT = RideConfig()
