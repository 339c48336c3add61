"""End-to-end jobs.  Each job takes a SparkSession and the folder holding
the input tables (one ``<name>.parquet`` per table) and returns a
DataFrame.  Building a job reads only small bounded inputs (word lists, the
fitted model's parameters, row counts used as size checks) and, for jobs
that number rows in a global order, checkpoints the sorted rows; the main
work runs when an action is called on the result."""
