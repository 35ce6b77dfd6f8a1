"""adsift: PySpark jobs for an ad exchange's data platform.

Cleans raw ad-exchange logs into a typed event table, reports funnel and
spend KPIs by day, region, app and device traits, builds per-user tag
profiles (with business areas found by geohash), keeps keyed dictionary and
profile-cell stores, redacts personal fields from shop app logs and extracts
links and media from stored web pages.  Batch jobs live in `adsift.plans`,
continuous ones in `adsift.streaming`; both compose the DataFrame operators
of `adsift.operators` and the column functions of `adsift.functions`.
"""
