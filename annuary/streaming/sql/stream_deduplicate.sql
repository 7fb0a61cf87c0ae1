SELECT DISTINCT * FROM sdmx_rows
