"""feedweave: Spark jobs for a Persian market-news and crypto-quote feed, an English
book corpus, a web link graph and a recipe classifier.

Subpackages:
  sources    readers for landed tables, topics, text, CSV and edge lists
  functions  column expressions (Jalali dates, Persian folding, English clean-up, numbers)
  operators  DataFrame -> DataFrame jobs (feeds, analytics, text, graph, ML)
  streaming  Structured Streaming versions of the feed preprocessors and rollups
  plans      named end-to-end queries over a folder of tables
"""

__version__ = "0.1.0"
