-- uses: facts
SELECT country, indicator,
       max(value) FILTER (year = 2015) AS y2015, max(value) FILTER (year = 2016) AS y2016,
       max(value) FILTER (year = 2017) AS y2017, max(value) FILTER (year = 2018) AS y2018,
       max(value) FILTER (year = 2019) AS y2019, max(value) FILTER (year = 2020) AS y2020,
       max(value) FILTER (year = 2021) AS y2021, max(value) FILTER (year = 2022) AS y2022,
       max(value) FILTER (year = 2023) AS y2023, max(value) FILTER (year = 2024) AS y2024,
       count(value) FILTER (year NOT BETWEEN 2015 AND 2024) AS n_other_years
FROM facts GROUP BY ALL
