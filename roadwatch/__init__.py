"""roadwatch: road-incident analytics on Apache Spark.

The package ranks accident places from official accident records and a
place gazetteer, profiles casualties, reverse-geocodes points offline, and
finds likely accident reports among geotagged social posts with a keyword
vocabulary and a Gaussian naive Bayes classifier.  Every operator is a plain
function from DataFrame to DataFrame (or Column to Column) built on Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.

Subpackages:
    functions  column expressions (parsing, rounding, geometry, tokens)
    sources    readers and writers for the raw file formats
    operators  DataFrame-to-DataFrame building blocks
    plans      end-to-end jobs over a folder of tables
    streaming  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
