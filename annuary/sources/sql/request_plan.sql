-- uses: first_requests
SELECT feed, indicator, request_no,
       CASE feed
           WHEN 'who' THEN 'https://gho.example/api/' || provider_code
           WHEN 'worldbank' THEN concat(
               'https://bank.example/v2/country/',
               (SELECT string_agg(iso3, ';' ORDER BY iso3) FROM countries),
               '/indicator/', provider_code, '?format=json&date=1960:2024&per_page=1000&page=1')
           ELSE 'https://sdmx.example/data/' || provider_code || CASE feed
               WHEN 'expenditure'
                   THEN '/.A.EXP_HEALTH.' || unit || '._T..' || category
                        || '.._T...?startPeriod=2015&'
               WHEN 'body_weight' THEN '/.A..._T..MSRD+SR?startPeriod=2010&'
               ELSE '/...AW67.C_C2..AW67+_Z..M2.YES.NO.NO...A?'
           END || 'dimensionAtObservation=AllDimensions&format=jsondata'
       END AS url
FROM first_requests
