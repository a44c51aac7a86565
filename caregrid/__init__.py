"""caregrid: facility-directory evidence analytics on Spark.

Raw scraped health-facility listings, a postal directory and district survey
indicators are cleaned into silver tables, scored into gold tables, and then
matched against whole tables of referral searches.  Every operator is a
DataFrame -> DataFrame function, so Catalyst plans the work and the same code
runs on a laptop or a cluster.

Layout:
  sources/    declared schemas, raw readers, atomic table publishing
  functions/  column-expression builders (text, JSON lists, geo, trigrams, flags)
  operators/  DataFrame -> DataFrame operators grouped by domain
  plans/      jobs that take (spark, data_dir) and compose operators end to end
  streaming/  Structured Streaming variants that reuse the batch operators
"""

__version__ = "0.1.0"
