"""The ride pipeline: raw fare and operations feeds of a range of service days to finished rides.

``RideRun`` declares each stage once as a DataFrame, built on first use. Stages that later steps
read several times (sequenced taps, the dated network, matched, boarded and alighted rides) are
materialised with ``store_taps`` so the plan stays short and a lost executor recomputes one stage.
Shuffles are keyed by (card, day) for sequences, (day, device, hour) for vehicle scans, and the
trip key or (day, route/bus, hour) for matching; all days of the range run in the same jobs.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelink.config import DEFAULT, RideConfig
from farelink.operators import alighting, boarding, calendar, matching, network, sequence
from farelink.plans.physical import store_taps, tasks_for
from farelink.sources import taps as tapsrc
from farelink.sources.tables import Feeds, scan_service_days

# Columns of a finished ride, in publication order.
RIDE_COLUMNS = [
    "tap_id", "card_id", "product_code", "product_name", "category", "riders", "network", "device",
    "declared_block", "declared_route", "calendar_date", "service_date", "service_sec", "schedule_id",
    "service_type", "period", "tap_type", "bus_seq", "journey_no", "tap_seq", "chain_no", "bus", "block", "route",
    "dep_sec", "arr_sec", "direction", "pattern", "trip_position", "match_code", "board_stop", "board_position",
    "board_x", "board_y", "board_method", "alight_stop", "alight_method",
]


def tap_day_range(card_taps: DataFrame, cash: DataFrame | None = None, cutoff_hour: int = 4) -> tuple[dt.date, dt.date]:
    """First and last service day holding a timed card tap or, with ``cash``, a cash payment (one small aggregate)."""
    from farelink.functions.clock import service_date

    times = card_taps.select(F.col("dthr_operation").alias("at"))
    if cash is not None:
        times = times.unionByName(cash.select(F.col("ts").alias("at")))
    row = times.agg(F.min("at").alias("a"), F.max("at").alias("b")).select(
        service_date("a", cutoff_hour).alias("a"), service_date("b", cutoff_hour).alias("b")
    ).first()
    return row["a"], row["b"]


def day_spans(days: list[dt.date], gap: int = 1) -> list[list[dt.date]]:
    """Split ascending days into groups whose neighbours lie at most ``gap`` days apart."""
    spans: list[list[dt.date]] = []
    for day in days:
        if spans and (day - spans[-1][-1]).days <= gap:
            spans[-1].append(day)
        else:
            spans.append([day])
    return spans


class RideRun:
    """All stages of one run over the service days ``first``..``last``.

    ``history``: published rides of earlier days (ride columns) used for habit votes in addition to
    the run's own earlier days. ``products``: (product_code, product_name). ``categories``:
    (code_key, category), default the built-in fare categories. ``materialize=False`` caches stages
    in executor memory instead of writing them (lineage is then kept, and lost on executor loss).
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds: Feeds,
        first,
        last,
        cfg: RideConfig = DEFAULT,
        history: DataFrame | None = None,
        products: DataFrame | None = None,
        categories: DataFrame | None = None,
        materialize: bool = True,
    ):
        self.spark = spark
        self.feeds = feeds
        self.first = first if isinstance(first, dt.date) else dt.date.fromisoformat(str(first))
        self.last = last if isinstance(last, dt.date) else dt.date.fromisoformat(str(last))
        self.cfg = cfg
        self.history = history
        self.products = products
        self.categories = categories
        self._keep = store_taps if materialize else (lambda df: df.persist())
        self.match_trace: dict = {}
        self.board_trace: dict = {}
        self.alight_trace: dict = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str, cfg: RideConfig = DEFAULT, **kw) -> "RideRun":
        feeds = Feeds.from_parquet(spark, root)
        first, last = tap_day_range(feeds.card_taps, feeds.cash_transactions, cfg.cutoff_hour)
        return cls(spark, feeds, first, last, cfg, **kw)

    def _together(self, *names: str) -> None:
        """Build these stages at the same time, so that small ones do not leave the cluster idle.

        None may need another one of them; what they share must be built before."""
        missing = [n for n in names if n not in self.__dict__]
        build = inheritable_thread_target(self.spark)(lambda name: getattr(self, name))
        if len(missing) > 1:
            with ThreadPoolExecutor(len(missing)) as pool:
                list(pool.map(build, missing))

    # ---- calendar -------------------------------------------------------------------------------
    @cached_property
    def spine(self) -> DataFrame:
        return calendar.calendar_spine(self.spark, self.first, self.last)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._keep(
            calendar.service_calendar(
                self.spine, self.feeds.schedule_versions, self.feeds.service_holidays, self.cfg.school_breaks
            )
        )

    # ---- taps -----------------------------------------------------------------------------------
    @cached_property
    def blocked_days(self) -> list[dt.date]:
        """Days of the range with an empty feed; no finished rides are made of them (``complete_days_only``).

        One small aggregate per feed over the range; the result has at most one row per day."""
        if not self.cfg.complete_days_only:
            return []
        from farelink.operators import reports

        counts = reports.source_completeness(
            self.spark, self.feeds.card_taps, self.feeds.cash_transactions, self.feeds.bus_dispatch,
            self.feeds.observed_trips, self.feeds.observed_stop_events, self.first, self.last, self.cfg.cutoff_hour,
        )
        rows = counts.where(~F.col("complete")).select("service_date").distinct().collect()
        return sorted(r["service_date"] for r in rows)

    def _open_days(self, df: DataFrame) -> DataFrame:
        blocked = self.blocked_days
        if not blocked:
            return df
        return df.where(~F.col("service_date").isin([F.lit(d) for d in blocked]))

    @cached_property
    def raw_card_taps(self) -> DataFrame:
        return scan_service_days(self.feeds.card_taps, self.first, self.last, self.cfg.cutoff_hour)

    @cached_property
    def card_taps(self) -> DataFrame:
        return tapsrc.clean_card_taps(self.raw_card_taps, self.cfg)

    @cached_property
    def cash_taps(self) -> DataFrame:
        lo = dt.datetime.combine(self.first, dt.time(self.cfg.cutoff_hour)).isoformat(" ")
        hi = dt.datetime.combine(self.last + dt.timedelta(days=1), dt.time(self.cfg.cutoff_hour)).isoformat(" ")
        trx = self.feeds.cash_transactions.where(
            (F.col("ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("ts") < F.lit(hi).cast("timestamp_ntz"))
        )
        return tapsrc.cash_taps(trx, self.feeds.cash_amounts, self.cfg)

    @cached_property
    def union_taps(self) -> DataFrame:
        return sequence.union_taps(self.card_taps, self.cash_taps)

    @cached_property
    def taps(self) -> DataFrame:
        """Deduplicated taps of all networks with tap_seq, bus_seq, journey_no and tap_type."""
        deduped = sequence.dedupe_taps(self.union_taps, tasks_for(self.raw_card_taps))
        return self._keep(sequence.link_journeys(sequence.tap_sequence(deduped, self.cfg), self.cfg))

    @cached_property
    def chained(self) -> DataFrame:
        """Home-network taps with chain_no (NULL without a device)."""
        home = self.taps.where(F.col("network") == self.cfg.home_network)
        return sequence.boarding_chains(home, self.cfg, self._keep)

    @cached_property
    def rides(self) -> DataFrame:
        """Home-network taps as rides with product, calendar labels and boarding chain."""
        return calendar.bus_rides(self.chained, self.calendar, self.products, self.cfg)

    @cached_property
    def metro(self) -> DataFrame:
        return calendar.metro_taps(self.taps, self.feeds.metro_stations, self.cfg)

    # ---- network --------------------------------------------------------------------------------
    @cached_property
    def dispatch(self) -> DataFrame:
        d = network.dispatch_intervals(self.feeds.bus_dispatch)
        return d.where(F.col("service_date").between(F.lit(self.first), F.lit(self.last)))

    @cached_property
    def stops_by_day(self) -> DataFrame:
        return self._keep(network.active_stops(self.feeds.bus_stops, self.calendar))

    @cached_property
    def dated_trips(self) -> DataFrame:
        return self._keep(network.dated_scheduled_trips(self.feeds.scheduled_trips, self.calendar))

    @cached_property
    def stop_times(self) -> DataFrame:
        return self._keep(
            network.dated_stop_times(self.feeds.scheduled_stop_times, self.dated_trips, self.stops_by_day, self.calendar)
        )

    @cached_property
    def spans(self) -> DataFrame:
        return network.block_spans(self.dispatch, self.dated_trips)

    @cached_property
    def operated(self) -> DataFrame:
        return network.operated_trips(self.dated_trips, self.spans)

    @cached_property
    def observed_events(self) -> DataFrame:
        """All observed stop events of the range's days and the day after (boarding reads them twice)."""
        e = self._in_range(self.feeds.observed_stop_events, last_extra_days=1)
        return self._keep(network.observed_stop_times(e, self.feeds.bus_stops, dwell_only=False))

    def _in_range(self, df: DataFrame, last_extra_days: int = 0) -> DataFrame:
        """Rows of an observed feed whose ``sdap_date`` falls in the run's days.

        The bounds on the raw text reach the scan, which then skips other days; the date after the last one
        lets a value with trailing blanks pass."""
        last = self.last + dt.timedelta(days=last_extra_days)
        lo, hi, after = (d.strftime("%Y%m%d") for d in (self.first, last, last + dt.timedelta(days=1)))
        raw = F.col("sdap_date")
        return df.where((raw >= lo) & (raw < after) & F.trim(raw).between(lo, hi))

    @cached_property
    def dwell_events(self) -> DataFrame:
        return network.observed_stop_times(
            self._in_range(self.feeds.observed_stop_events), self.feeds.bus_stops, dwell_only=True
        )

    @cached_property
    def observed_times(self) -> DataFrame:
        return network.observed_trip_times(
            self._in_range(self.feeds.observed_trips), self._in_range(self.feeds.observed_stop_events)
        )

    @cached_property
    def trips(self) -> DataFrame:
        """Operated trips with their observed bus, start and end."""
        return self._keep(network.attach_observed_times(self.operated, self.observed_times))

    @cached_property
    def loops(self) -> DataFrame:
        return network.loop_trips(self.dated_trips)

    @cached_property
    def handoffs(self) -> DataFrame:
        return network.terminal_handoffs(self.stop_times, self.dated_trips)

    @cached_property
    def downstream(self) -> DataFrame:
        return network.downstream_stops(self.stop_times, self.loops)

    @cached_property
    def served(self) -> DataFrame:
        return self._keep(network.served_stops(self.downstream, self.loops, self.dwell_events, self.observed_events))

    # ---- inference ------------------------------------------------------------------------------
    @cached_property
    def matched(self) -> DataFrame:
        self._together("taps", "calendar")
        self._together("rides", "dated_trips")
        m = matching.match_trips(self.rides, self.trips, self.cfg, stages=self.match_trace, keep=self._keep)
        return self._keep(matching.flatten_trip(m))

    @cached_property
    def to_board(self) -> DataFrame:
        """Matched rides with the wall-clock second, as the boarding rules read them."""
        return self.matched.withColumn(
            "wall_sec",
            F.when(F.col("service_sec") >= 86400, F.col("service_sec") - 86400).otherwise(F.col("service_sec")),
        )

    @cached_property
    def boarded(self) -> DataFrame:
        history = None if self.history is None else self.history.select(
            "card_id", "service_date", "service_sec", "route", "direction", "board_stop", "board_method"
        )
        self._together("taps", "calendar", "observed_events")
        self._together("rides", "dated_trips", "stops_by_day")
        self._together("trips", "stop_times")
        b = boarding.infer_boardings(
            self.to_board, self.stop_times, self.observed_events, history, self.handoffs, self.cfg, stage=self._keep,
            trace=self.board_trace,
        )
        return boarding.flatten_board(b)

    @cached_property
    def alighted(self) -> DataFrame:
        history = None
        if self.history is not None:
            history = self.history.select(
                "card_id", "service_date", "service_sec", "board_stop", "direction", "route", "declared_route",
                "alight_stop", "alight_method",
            )
        self._together("taps", "calendar", "observed_events")
        self._together("rides", "dated_trips", "stops_by_day")
        self._together("trips", "stop_times")
        self._together("boarded", "served", "blocked_days")
        if self.cfg.recursive_history:
            from farelink.plans.history import alight_day_by_day

            return alight_day_by_day(self, history)
        return alighting.infer_alightings(
            self.boarded, self.taps, self.metro, self.served, self.stop_times, self.stops_by_day, history, self.cfg,
            stage=self._keep, trace=self.alight_trace,
        )

    @cached_property
    def finished(self) -> DataFrame:
        """Finished rides: trip, boarding, alighting, period and fare category (``RIDE_COLUMNS``)."""
        cats = self.categories if self.categories is not None else calendar.category_table(self.spark)
        r = calendar.with_fare_category(calendar.with_time_period(self._open_days(self.alighted)), cats)
        return r.withColumnRenamed("detailed_type", "service_type_d").select(
            *[
                F.col("service_type_d").alias("service_type") if c == "service_type" else F.col(c)
                for c in RIDE_COLUMNS
            ]
        )


def enrich_rides(spark: SparkSession, feeds: Feeds, first, last, cfg: RideConfig = DEFAULT, **kw) -> DataFrame:
    """Raw feeds of the service days ``first``..``last`` to finished rides (see ``RideRun``)."""
    return RideRun(spark, feeds, first, last, cfg, **kw).finished
