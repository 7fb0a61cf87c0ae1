-- uses: wide_mart_rebuild
SELECT * FROM wide_mart_rebuild
