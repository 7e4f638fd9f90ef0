"""cartlake: an online shop's landing-to-mart data platform on Apache Spark.

Bronze tables are loaded from landed JSON files, silver models clean and
expand them, gold models hold dimensions, an order fact and a monthly
category mart, quality checks grade every layer, and a Structured Streaming
job ingests live order events.  Every job is a DataFrame transformation on
built-in Spark functions; paths are always arguments.
"""

__version__ = "0.1.0"
