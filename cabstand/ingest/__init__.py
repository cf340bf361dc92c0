"""Jobs that ingest files and web pages into the data lake, the warehouse or a database."""
