"""Ride inference for a city bus network on Spark: fare taps to trips, boarding and alighting stops."""
