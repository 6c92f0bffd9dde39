"""Spark pipeline that builds a cleaned text corpus about one country from daily dumps of geolocated social posts."""

__version__ = "0.1.0"
