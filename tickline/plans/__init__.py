"""Jobs over a folder of Parquet tables: each function takes (spark, tables_dir).

``tables_dir`` holds one ``<feed>.parquet`` per input feed. Batch jobs return a
DataFrame; streaming jobs run the stream to the end of the available input,
write their sink, and return the sink read back as a table.
"""
