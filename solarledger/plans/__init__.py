"""Jobs that store tables: batch ingest, table maintenance and the spot-price store.

Each job writes complete Parquet tables into a folder it is given.  A table
whose commit marker exists is never written again, so a rerun or a resumed
run leaves the same tables and no row twice.
"""
