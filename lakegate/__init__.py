"""lakegate: pre-load checks and loads for a batch ingestion lake, on Spark.

The library covers the work that comes before and during a batch load:

* parameter documents: validate, version and look up scalar and list
  parameters of JSON documents held in a table column;
* landing folders: count and classify the entries of many folders from a
  storage listing table (or a real filesystem, listed on executors);
* landing files: parse the landed text lines into a typed, partitioned table
  with a quarantine, in batch, restartable or streaming form.

Every job is a DataFrame plan; Python code only runs where Spark has no
built-in equivalent (listing a real filesystem).
"""

__version__ = "0.1.0"
