"""Ready-to-run jobs: each takes a SparkSession and the folder holding the feeds as Parquet, runs one
operator of the pipeline over the whole tables, and returns its result with a fixed set of columns.

Jobs over rides build one ``RideRun`` and read the stage they need, so each job runs exactly the
steps the full pipeline runs up to that point. The service days processed are those holding taps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.config import DEFAULT
from farelink.operators import alighting, boarding, calendar, decoding, demand, devices, forecast, matching, network, quality, reach, reports, rhythms, sequence
from farelink.plans.physical import store, tasks_for
from farelink.plans.rides import RideRun, tap_day_range
from farelink.plans.workspace import fresh_dir
from farelink.sources import taps as tapsrc
from farelink.sources.tables import Feeds, read_table
from farelink.sources.tables import scan_service_days as days_of_taps

BOARD_OUT = ["tap_id", "board_stop", "board_position", "board_x", "board_y", "board_method"]
MATCH_OUT = ["tap_id", "match_code", "bus", "block", "route", "dep_sec", "arr_sec", "trip_position"]

#: Service days of a calendar when none are asked for.
FIRST_DAY, LAST_DAY = dt.date(2025, 2, 17), dt.date(2025, 3, 23)


def _run(spark: SparkSession, root: str, **kw) -> RideRun:
    return RideRun.from_parquet(spark, root, **kw)


def _flat_board(w: DataFrame, *extra: str) -> DataFrame:
    return w.select(
        "tap_id", F.col("w.stop").alias("board_stop"), F.col("w.position").alias("board_position"),
        F.col("w.x").alias("board_x"), F.col("w.y").alias("board_y"), F.col("w.method").alias("board_method"), *extra,
    )


def _flat_match(w: DataFrame) -> DataFrame:
    return w.select("tap_id", "match_code", *[F.col(f"trip.{f}").alias(f) for f in matching.TRIP_FIELDS])


def _all_card_taps(spark, root):
    return tapsrc.clean_card_taps(read_table(spark, root, "card_taps"))


def _all_cash_taps(spark, root):
    return tapsrc.cash_taps(read_table(spark, root, "cash_transactions"), read_table(spark, root, "cash_amounts"))


def _dedupe(spark, root, taps):
    return sequence.dedupe_taps(taps, tasks_for(read_table(spark, root, "card_taps")))


def _deduped_card_taps(spark, root):
    return _dedupe(spark, root, _all_card_taps(spark, root).select(*_TAP_OUT))


def _card_rides(spark, root):
    """Home-network card taps, one for each key."""
    taps = _deduped_card_taps(spark, root)
    return taps.where(F.col("network") == DEFAULT.home_network)


def _deduped(spark, root):
    return _dedupe(spark, root, sequence.union_taps(_all_card_taps(spark, root), _all_cash_taps(spark, root)))


# ---- taps ---------------------------------------------------------------------------------------
def service_day_clock(spark: SparkSession, root: str) -> DataFrame:
    """Service day, 28-hour second and hour of every timed card tap."""
    return tapsrc.service_day_clock(read_table(spark, root, "card_taps"))


def scan_service_days(spark: SparkSession, root: str) -> DataFrame:
    """All card taps of the service days holding taps, with their service_date."""
    ct = read_table(spark, root, "card_taps")
    return days_of_taps(ct).drop("dthr_reception")


def clean_card_taps(spark: SparkSession, root: str) -> DataFrame:
    return _all_card_taps(spark, root).select(
        "network", "card_id", "product_code", "calendar_date", "service_date", "service_sec", "declared_block",
        "declared_route", "device", "riders",
    )


def tap_keys(spark: SparkSession, root: str) -> DataFrame:
    return _all_card_taps(spark, root).select("tap_id", "card_id", "service_date", "service_sec")


def tap_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw card tap with its rejection reason (NULL when usable).

    The rejected rows are also written, with their reason, to a fresh quarantine table under the
    session's working folder, partitioned by service day.
    """
    validated = tapsrc.tap_validation(read_table(spark, root, "card_taps"))
    quarantine = fresh_dir(spark, "quarantine")
    tapsrc.write_quarantine(validated, quarantine)
    return validated.select("card_id", "dthr_operation", "reseauoperation", "reason")


def cash_ridership(spark: SparkSession, root: str) -> DataFrame:
    return tapsrc.cash_ridership(read_table(spark, root, "cash_amounts")).select("loc_n", "id", "tr_seq", "amt", "riders")


def cash_taps(spark: SparkSession, root: str) -> DataFrame:
    return _all_cash_taps(spark, root).select(
        "card_id", "network", "product_code", "service_date", "service_sec", "device", "declared_route",
        "declared_block", "riders",
    )


_TAP_OUT = ["tap_id", "card_id", "network", "product_code", "service_date", "service_sec", "declared_route",
            "declared_block", "device", "riders"]


def union_taps(spark: SparkSession, root: str) -> DataFrame:
    return sequence.union_taps(_all_card_taps(spark, root), _all_cash_taps(spark, root)).select(*_TAP_OUT)


def dedupe_taps(spark: SparkSession, root: str) -> DataFrame:
    return _deduped(spark, root).select(*_TAP_OUT)


def tap_sequence(spark: SparkSession, root: str) -> DataFrame:
    return sequence.tap_sequence(_deduped(spark, root)).select("tap_id", "card_id", "service_date", "service_sec", "tap_seq")


def bus_sequence(spark: SparkSession, root: str) -> DataFrame:
    return sequence.tap_sequence(_deduped(spark, root)).select("tap_id", "network", "service_sec", "bus_seq")


def link_journeys(spark: SparkSession, root: str) -> DataFrame:
    linked = sequence.link_journeys(_deduped(spark, root))
    return linked.where(F.col("network") == DEFAULT.home_network).select(
        "tap_id", "card_id", "service_date", "service_sec", "declared_route", "journey_no", "tap_type"
    )


def journeys_per_route_day(spark: SparkSession, root: str) -> DataFrame:
    """Journeys and transfers per day and declared route, from card taps."""
    taps = _deduped_card_taps(spark, root)
    linked = sequence.link_journeys(taps)
    return reports.journeys_per_route_day(linked).select("service_date", "route", "taps", "journeys", "transfers")


def transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Transfers per service day between the journey's opening route and the route transferred to."""
    linked = sequence.link_journeys(_deduped(spark, root))
    return reports.transfer_flows(linked).select("service_date", "from_route", "to_route", "transfers", "riders")


def vehicle_tap_gaps(spark: SparkSession, root: str) -> DataFrame:
    return sequence.vehicle_tap_gaps(_deduped(spark, root)).select(
        "tap_id", "service_date", "device", "service_sec", "vehicle_rank", "prev_sec", "gap"
    )


def boarding_chains(spark: SparkSession, root: str) -> DataFrame:
    return sequence.boarding_chains(sequence.vehicle_tap_gaps(_deduped(spark, root))).select(
        "tap_id", "service_date", "device", "service_sec", "chain_no"
    )


def late_tap_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_tap_arrivals(read_table(spark, root, "card_taps"), DEFAULT.settle_days)


def source_completeness(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds.from_parquet(spark, root)
    first, last = tap_day_range(f.card_taps)
    return reports.source_completeness(
        spark, f.card_taps, f.cash_transactions, f.bus_dispatch, f.observed_trips, f.observed_stop_events, first, last
    ).select("service_date", "feed", "row_count", "complete")


# ---- calendar -----------------------------------------------------------------------------------
def calendar_spine(spark: SparkSession, root: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """One row per date from ``first`` to ``last``."""
    return calendar.calendar_spine(spark, first, last)


def service_calendar(spark: SparkSession, root: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Schedule version and day type of each date from ``first`` to ``last``."""
    return RideRun(spark, Feeds.from_parquet(spark, root), first, last).calendar.select("date", "schedule_id", "service_type", "detailed_type", "school_break")


def bus_rides(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).rides.select(
        "tap_id", "card_id", "service_date", "service_sec", "product_code", "product_name", "schedule_id", "detailed_type"
    )


def metro_taps(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).metro.select("tap_id", "card_id", "service_date", "service_sec", "tap_seq", "station", "x", "y")


def time_period_bands(spark: SparkSession, root: str) -> DataFrame:
    return calendar.with_time_period(_card_rides(spark, root)).select("tap_id", "service_sec", "period")


def fare_categories(spark: SparkSession, root: str) -> DataFrame:
    return calendar.with_fare_category(_card_rides(spark, root), calendar.category_table(spark)).select(
        "tap_id", "product_code", "category"
    )


# ---- network ------------------------------------------------------------------------------------
def dispatch_intervals(spark: SparkSession, root: str) -> DataFrame:
    return network.dispatch_intervals(read_table(spark, root, "bus_dispatch"))


def dispatch_occurrences(spark: SparkSession, root: str) -> DataFrame:
    return network.dispatch_occurrences(network.dispatch_intervals(read_table(spark, root, "bus_dispatch"))).select(
        "service_date", "block", "bus", "start_sec", "end_sec", "occurrence"
    )


def active_stops(spark: SparkSession, root: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Stops with coordinates on each service day from ``first`` to ``last``."""
    return RideRun(spark, Feeds.from_parquet(spark, root), first, last).stops_by_day


def dated_scheduled_trips(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).dated_trips


def dated_stop_times(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).stop_times


def observed_trip_times(spark: SparkSession, root: str) -> DataFrame:
    return network.observed_trip_times(read_table(spark, root, "observed_trips"), read_table(spark, root, "observed_stop_events"))


def observed_stop_times(spark: SparkSession, root: str) -> DataFrame:
    return network.observed_stop_times(read_table(spark, root, "observed_stop_events"), read_table(spark, root, "bus_stops"), True)


def block_spans(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).spans.select("service_date", "block", "bus", "first_seq", "last_seq", "span_start", "span_end")


def operated_trips(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).operated.select(
        "service_date", "block", "dep_sec", "arr_sec", "route", "trip_seq", "direction", "pattern", "period", "bus",
        "trip_position",
    )


def assign_buses(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return network.assign_buses(run.dated_trips, run.dispatch)


def attach_observed_times(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).trips.select("service_date", "block", "dep_sec", "bus", "obs_bus", "obs_start", "obs_end")


def loop_trips(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).loops.select(
        "service_date", "block", "dep_sec", "route", "loop_no", "next_dep_sec", "next_direction", "next_pattern",
        "first_last_pos",
    )


def terminal_handoffs(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).handoffs


def downstream_stops(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).downstream.select(
        "service_date", "block", "dep_sec", "stop_id", "loop_position", "direction", "stop_sec", "x", "y", "own_trip"
    )


def served_stops(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).served.select("service_date", "block", "dep_sec", "loop_position", "obs_dep", "served")


# ---- matching -----------------------------------------------------------------------------------
def match_trips(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).matched.select(
        "tap_id", "match_code", "bus", "block", "route", "dep_sec", "arr_sec", "direction", "pattern", "trip_position",
        "period",
    )


def _family(spark, root, build) -> DataFrame:
    run = _run(spark, root)
    found = matching._best(build(run.rides, run.trips, run.cfg))
    return _flat_match(found.where(F.col("match_code").isNotNull())).select(*MATCH_OUT)


def match_observed_bus(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, matching.observed_bus_candidates)


def match_dispatched_bus(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, matching.dispatched_bus_candidates)


def match_route_block(spark: SparkSession, root: str) -> DataFrame:
    return _family(spark, root, matching.route_block_candidates)


def _traced_match(spark, root, name) -> DataFrame:
    run = _run(spark, root)
    run.matched
    return _flat_match(run.match_trace[name])


def match_donor_trip(spark: SparkSession, root: str) -> DataFrame:
    return _traced_match(spark, root, "donor").select(*MATCH_OUT)


def match_route_only(spark: SparkSession, root: str) -> DataFrame:
    return _traced_match(spark, root, "route_only").select(*MATCH_OUT)


def school_extras(spark: SparkSession, root: str) -> DataFrame:
    return _traced_match(spark, root, "extras").select(
        "tap_id", "match_code", "block", "route", "bus", "dep_sec", "arr_sec", "direction", "period"
    )


def chain_trip_override(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).matched.select("tap_id", "match_code", "block", "dep_sec", "arr_sec", "bus")


# ---- boarding -----------------------------------------------------------------------------------
def infer_boardings(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).boarded.select(*BOARD_OUT)


def _traced_board(spark, root, name, *extra) -> DataFrame:
    run = _run(spark, root)
    run.boarded
    return _flat_board(run.board_trace[name], *extra)


def board_shuttle(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return _flat_board(boarding.board_shuttle(run.to_board, run.stop_times, run.cfg))


def board_observed_clock(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return _flat_board(boarding.board_observed_clock(run.to_board, run.observed_events, run.cfg))


def board_observed_service(spark: SparkSession, root: str) -> DataFrame:
    return _traced_board(spark, root, "observed_service")


def board_nearest_scheduled(spark: SparkSession, root: str) -> DataFrame:
    return _traced_board(spark, root, "nearest_scheduled")


def board_before_departure(spark: SparkSession, root: str) -> DataFrame:
    return _traced_board(spark, root, "before_departure")


def board_block_schedule(spark: SparkSession, root: str) -> DataFrame:
    return _traced_board(spark, root, "block_schedule")


def board_from_history(spark: SparkSession, root: str) -> DataFrame:
    return _traced_board(spark, root, "history", "votes")


def board_chain_observed(spark: SparkSession, root: str) -> DataFrame:
    return _traced_board(spark, root, "chain_observed")


def board_chain_scheduled(spark: SparkSession, root: str) -> DataFrame:
    return _traced_board(spark, root, "chain_scheduled")


def board_terminal_correction(spark: SparkSession, root: str) -> DataFrame:
    """Boarded rides after the terminal correction; at its default (off) they pass through unchanged."""
    return _run(spark, root).boarded.select("tap_id", "dep_sec", "board_stop", "board_position", "board_method")


# ---- alighting ----------------------------------------------------------------------------------
def _alighting_run(spark, root, **kw) -> RideRun:
    run = _run(spark, root, **kw)
    run.alighted
    return run


def next_tap_pairs(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return alighting.next_tap_pairs(alighting.narrow_rides(run.boarded), run.taps, run.metro)


def last_first_pairs(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    r = run.boarded.withColumn("alight_stop", F.lit(None).cast("int"))
    return alighting.last_first_pairs(r)


def choose_alighting(spark: SparkSession, root: str) -> DataFrame:
    """The choice among next-tap candidates of every ride that has some."""
    run = _alighting_run(spark, root)
    return alighting.choose_alighting(run.alight_trace["next_tap_candidates"], run.cfg)


def _alight_out(df: DataFrame) -> DataFrame:
    return df.select("tap_id", F.col("w_stop").alias("alight_stop"), F.col("w_method").alias("alight_method"))


def infer_alightings(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).alighted.select("tap_id", "alight_stop", "alight_method")


def alight_shuttle(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return _alight_out(alighting.alight_shuttle(run.matched, run.stop_times, run.cfg))


def alight_before_metro(spark: SparkSession, root: str) -> DataFrame:
    return _alight_out(_alighting_run(spark, root).alight_trace["next_tap"].where(F.col("w_method") == 1))


def alight_before_bus(spark: SparkSession, root: str) -> DataFrame:
    return _alight_out(_alighting_run(spark, root).alight_trace["next_tap"].where(F.col("w_method") == 2))


def alight_return_home(spark: SparkSession, root: str) -> DataFrame:
    return _alight_out(_alighting_run(spark, root).alight_trace["return_home"])


def reject_same_stop(spark: SparkSession, root: str) -> DataFrame:
    run = _alighting_run(spark, root)
    return alighting.reject_same_stop(run.alight_trace["before_reject"]).select("tap_id", "alight_stop", "alight_method")


def reject_short_ride(spark: SparkSession, root: str) -> DataFrame:
    run = _alighting_run(spark, root)
    return alighting.reject_short_ride(run.alight_trace["before_reject"], run.stops_by_day, run.cfg).select(
        "tap_id", "alight_stop", "alight_method"
    )


def alight_from_history(spark: SparkSession, root: str) -> DataFrame:
    h = _alighting_run(spark, root).alight_trace["habit"]
    return h.select("tap_id", F.col("w_stop").alias("alight_stop"), F.col("w_method").alias("alight_method"), "votes")


def alight_history_recursive(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root, cfg=DEFAULT.with_(recursive_history=True))
    return run.alighted.select("tap_id", "service_date", "alight_stop", "alight_method")


def alight_next_day(spark: SparkSession, root: str, enabled: bool = DEFAULT.next_day_alighting) -> DataFrame:
    """Rides resolved by next-day alighting; none unless ``enabled``."""
    if not enabled:
        return spark.createDataFrame([], "tap_id string, alight_stop int, alight_method int")
    return _alight_out(_alighting_run(spark, root, cfg=DEFAULT.with_(next_day_alighting=True)).alight_trace["next_day"])


# ---- finished rides and reports -----------------------------------------------------------------
def enrich_rides(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).finished


def stop_boardings_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.stop_boardings_by_period(_run(spark, root).finished)


def stop_to_stop_flows(spark: SparkSession, root: str) -> DataFrame:
    return reports.stop_to_stop_flows(_run(spark, root).finished)


def trip_ridership(spark: SparkSession, root: str) -> DataFrame:
    return reports.trip_ridership(_run(spark, root).finished)


def rule_yield(spark: SparkSession, root: str) -> DataFrame:
    return reports.rule_yield(_run(spark, root).finished)


def unmatched_rides_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Rides left without a trip per day and declared route, by why no rule fitted."""
    run = _run(spark, root)
    return quality.unmatched_rides_by_cause(run.matched, run.dispatch, run.observed_times)


def alighting_yield_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Share of located rides per day and matched route that each alighting method resolved."""
    return quality.alighting_yield_by_route(_run(spark, root).finished)


def journey_origin_destination(spark: SparkSession, root: str) -> DataFrame:
    """Whole journeys between first boarding and last alighting stop, per day and time of day."""
    return quality.journey_origin_destination(_run(spark, root).finished)


def trip_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Riders boarding, leaving and on board at every stop of the trips in use."""
    run = _run(spark, root)
    return quality.trip_load_profile(run.finished, run.stop_times, run.downstream)


def habit_alighting_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often the habit rule finds the stop that other taps give."""
    run = _run(spark, root)
    return quality.habit_alighting_accuracy(store(run.finished), run.downstream, run.stops_by_day, run.cfg)


def farebox_clock_drift(spark: SparkSession, root: str) -> DataFrame:
    """Clock error of each fare device and service day."""
    f = Feeds.from_parquet(spark, root)
    trips = network.observed_trip_times(f.observed_trips, f.observed_stop_events)
    events = network.observed_stop_times(f.observed_stop_events, f.bus_stops, dwell_only=False)
    return devices.farebox_clock_drift(_deduped(spark, root), trips, events)


def decode_boardings_by_trip(spark: SparkSession, root: str) -> DataFrame:
    """Boarding stops of all rides of a trip, chosen together so that the bus never runs backwards."""
    run = _run(spark, root)
    return decoding.decode_boardings(run.matched, run.stop_times, run.observed_events)


def balanced_stop_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Riders between all stops of a route, those of unknown alighting stop included."""
    return demand.balanced_stop_matrix(_run(spark, root).finished)


#: The five weeks of the calendar, and all of them together.
WEEKS = [(FIRST_DAY + dt.timedelta(days=7 * w), FIRST_DAY + dt.timedelta(days=7 * w + 6)) for w in range(5)] + [(FIRST_DAY, LAST_DAY)]


def distinct_cards_rollup(spark: SparkSession, root: str, ranges: list[tuple[dt.date, dt.date]] = WEEKS) -> DataFrame:
    """Different cards boarding at each stop within each range of days, from summaries stored by day."""
    path = fresh_dir(spark, "card-sketches")
    demand.store_card_sketches(_run(spark, root).finished, path)
    return demand.distinct_cards(spark, path, ranges)


def frequent_route_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Routes that many journeys ride in the same order."""
    taps = _deduped_card_taps(spark, root)
    return demand.frequent_route_sequences(sequence.link_journeys(taps))


def rider_delays(spark: SparkSession, root: str) -> DataFrame:
    """How late riders reach their alighting stop, per day, route and time of day."""
    run = _run(spark, root)
    return quality.rider_delays(run.finished, run.stop_times, run.downstream, run.observed_events)


#: Second of the service day at which riders leave the stations, 08:00.
LEAVING_SEC = 28_800


def earliest_arrivals(spark: SparkSession, root: str, start: int = LEAVING_SEC) -> DataFrame:
    """Earliest arrival at every stop from each metro station, on the timetable of each day."""
    run = RideRun(spark, Feeds.from_parquet(spark, root), FIRST_DAY, LAST_DAY)
    return reach.earliest_arrivals(run.stop_times, run.feeds.metro_stations, start)


def ridership_forecast(
    spark: SparkSession, root: str, first: dt.date = LAST_DAY - dt.timedelta(days=6), last: dt.date = LAST_DAY
) -> DataFrame:
    """Rides expected from ``first`` to ``last`` per declared route and time of day, beside those that came."""
    taps = calendar.with_time_period(_deduped(spark, root).where(F.col("network") == DEFAULT.home_network))
    feeds = Feeds.from_parquet(spark, root)
    earliest, _ = tap_day_range(feeds.card_taps, feeds.cash_transactions)
    days = RideRun(spark, feeds, min(earliest, first), last)
    return forecast.ridership_forecast(taps, days.calendar, days.dated_trips, first, last)


def rider_rhythms(spark: SparkSession, root: str) -> DataFrame:
    """Groups of cards that travel at the same times of the week."""
    return rhythms.rider_rhythms(_deduped_card_taps(spark, root))


# ---- streaming ----------------------------------------------------------------------------------
def land_taps_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the card tap feed into a fresh store under the session's working folder; return the store."""
    from farelink.streaming import landing

    base = fresh_dir(spark, "landing")
    landing.land_taps(spark, root, f"{base}/store", f"{base}/checkpoint", file_glob="card_taps.parquet")
    return landing.landed_taps(spark, f"{base}/store")


def incremental_rides(spark: SparkSession, root: str) -> DataFrame:
    """Land the tap feed and publish every settled, complete service day into a fresh ride table."""
    from farelink.streaming import landing

    base = fresh_dir(spark, "incremental")
    return landing.incremental_rides(
        spark, Feeds.from_parquet(spark, root), root, f"{base}/store", f"{base}/checkpoint", f"{base}/rides",
        dt.date.today(), file_glob="card_taps.parquet",
    )


def live_boarding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stream the card taps and keep the groups boarding each bus together up to date."""
    from farelink.streaming import groups

    base = fresh_dir(spark, "groups")
    return groups.follow_boarding_groups(
        spark, root, _all_cash_taps(spark, root), f"{base}/store", f"{base}/checkpoint", f"{base}/groups", file_glob="card_taps.parquet"
    )
