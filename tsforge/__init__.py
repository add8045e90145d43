"""tsforge: time-series preparation, profiling and forecasting as Spark jobs.

The library turns raw event feeds into gap-free keyed series, profiles data
quality and distributions, tests stationarity, builds scaled sliding-window
samples and time-ordered splits, and trains and evaluates forecasters, all as
DataFrame -> DataFrame operators that run on any number of keyed series.
"""

__version__ = "0.1.0"
