"""Ready-made reports. Each query function takes (spark, data_dir) and returns a DataFrame;
the DataFrame-level function beside it does the work on already loaded tables."""
