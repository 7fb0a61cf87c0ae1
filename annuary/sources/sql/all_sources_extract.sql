-- uses: who_extract, worldbank_extract
-- uses: sdmx_expenditure_extract, sdmx_body_weight_extract, sdmx_tax_rate_extract
SELECT 'who' AS source, * FROM who_extract
UNION ALL SELECT 'worldbank', * FROM worldbank_extract
UNION ALL SELECT 'sdmx', * FROM sdmx_expenditure_extract
UNION ALL SELECT 'sdmx', * FROM sdmx_body_weight_extract
UNION ALL SELECT 'sdmx', * FROM sdmx_tax_rate_extract
