"""eventlake: a bronze / silver / gold lake for the event logs of a music-streaming service.

Topics of JSON events are ingested with Structured Streaming into typed Parquet
logs (bronze), modelled as facts and dimensions (silver), and aggregated into
marts (gold), all as DataFrame functions that also serve Spark SQL.
"""

__version__ = "0.1.0"
