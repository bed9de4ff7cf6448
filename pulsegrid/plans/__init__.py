"""Jobs: each takes a session and the folder holding the Parquet tables,
reads what it needs and returns the result as a DataFrame.  Jobs that
also write (quarantines, reports, partitioned folders, topics) put their
outputs in a fresh folder below the shared checkpoint folder."""
