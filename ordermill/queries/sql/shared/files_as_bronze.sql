with bronze_lines as materialized (select *, timestamptz '2000-01-01' as loaded_at from ($ingested_rows))
