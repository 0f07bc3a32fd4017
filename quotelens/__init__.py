"""quotelens: request-for-quote analytics on Spark.

Attach to each request for quote the figures a dealer needs to price it (trade
counts and volumes by entity and instrument over the past week, month and year,
the recent average price, the buy/sell ratio and the trader's strike rate),
computed from the trade history with DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
