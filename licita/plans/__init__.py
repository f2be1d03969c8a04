"""The named jobs. Each takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (one ``<name>.parquet`` dataset per table) and returns a DataFrame."""
