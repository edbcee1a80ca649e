"""Jobs and reports for both domains.

Each module defines the DataFrame transformations for one topic, followed by its query entry points:
functions that take ``(spark, data_dir)`` and apply the transformations to a directory of landed tables.
"""
