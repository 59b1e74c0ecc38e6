"""bidscope: ad-log analytics and audience profiling on Spark DataFrames.

Raw real-time-bidding logs become typed Parquet; funnel reports count
requests, bids, wins, impressions, clicks and spend by region, carrier,
network, device, OS, app and business area; every log row is tagged and the
tags are summed into session and daily profiles; device ids are merged into
users by connected components; coordinates are mapped to business areas; and
the log's message stream is consumed with stored, resumable progress.
"""

__version__ = "0.1.0"
