"""proplake: turn captured property-listing web pages into clean listing tables with Spark.

The package works on pages that were already fetched and stored (it never crawls):
search-result captures become listing URLs, detail captures become typed,
geo-enriched, deduplicated listings plus a rejects table, and the scrapers'
append-only files (listing JSON lines, completed-URL logs, failed-URL logs) are
read back, audited and exported.

Layout:
  sources/    readers and writers for the capture store and the scraper files
  functions/  column functions (URL fields, typing rules, text patterns, geography)
              and the one markup pass that runs in Python on the executors
  operators/  DataFrame -> DataFrame jobs (links, paging, attempts, JSON-LD,
              attributes, dedup, ledgers, audits)
  plans/      end-to-end jobs per site
  streaming/  Structured Streaming versions of the incremental jobs
  jobs        one function per named job, taking (spark, table_folder)
"""

__version__ = "0.1.0"
