"""Jobs that incrementally update stored tables as exports arrive.

Rows can be duplicated or arrive weeks late, and none may be dropped, so a watermark cannot bound the
state of a streaming aggregation. State that grows with the data is therefore kept in Parquet tables,
and each batch reads and rewrites only the affected parts. Only ``onset_gaze`` keeps such state in Spark's
state store, and it routes late rows separately so that its watermark does not drop them.
"""
