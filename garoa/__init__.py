"""Garoa: a weather-station data lake and next-day rain forecasts on Apache Spark.

Raw hourly files (bronze) are aggregated to one row per station and day (silver), then transformed
into time-series features (gold) for reports, crop studies and rain classifiers.
"""
