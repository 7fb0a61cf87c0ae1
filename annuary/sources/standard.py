"""The default indicators and countries for a refresh, used unless custom lists are provided."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annuary.model import CATALOG_SCHEMA, DIMENSION_SCHEMA

# Stored indicator names mapped to their WHO Global Health Observatory codes.
WHO_CODES = {
    "obesity_adults": "NCD_BMI_30A",
    "overweight_adults": "NCD_BMI_25A",
    "bmi_mean": "NCD_BMI_MEAN",
    "diabetes_prevalence": "NCD_DIABETES_PREVALENCE_AGESTD",
    "raised_fpg": "NCD_GLUC_04",
    "fpg_mean": "NCD_GLUC_01",
    "physical_inactivity": "NCD_PAA",
    "che_gdp_pct": "GHED_CHEGDP_SHA2011",
    "oop_share_che": "GHED_OOPSCHE_SHA2011",
}

# Stored indicator names mapped to their World Bank series codes.
WORLDBANK_CODES = {
    "population": "SP.POP.TOTL",
    "rural_population_pct": "SP.RUR.TOTL.ZS",
    "population_15_64_pct": "SP.POP.1564.TO.ZS",
    "population_65_plus_pct": "SP.POP.65UP.TO.ZS",
    "life_expectancy_total": "SP.DYN.LE00.IN",
    "life_expectancy_female": "SP.DYN.LE00.FE.IN",
    "life_expectancy_male": "SP.DYN.LE00.MA.IN",
    "under5_mortality_rate": "SH.DYN.MORT",
    "malnutrition_prevalence_under5": "SH.STA.MALN.ZS",
    "diabetes_prevalence_20_79": "SH.STA.DIAB.ZS",
    "overweight_prevalence_under5": "SH.STA.OWGH.ZS",
    "gdp_usd": "NY.GDP.MKTP.CD",
    "gdp_per_capita_usd": "NY.GDP.PCAP.CD",
    "health_expenditure_pct_gdp": "SH.XPD.CHEX.GD.ZS",
    "health_expenditure_per_capita_usd": "SH.XPD.CHEX.PC.CD",
    "gini_index": "SI.POV.GINI",
    "poverty_headcount_320_day": "SI.POV.LMIC.GP",
    "adult_literacy_rate": "SE.ADT.LITR.ZS",
    "unemployment_rate": "SL.UEM.TOTL.ZS",
}

# The OECD dataflows for the three cube feeds.
HEALTH_ACCOUNTS_FLOW = "OECD.ELS.HD,DSD_SHA@DF_SHA,"
BODY_WEIGHT_FLOW = "OECD.ELS.HD,DSD_HEALTH_LVNG@DF_HEALTH_LVNG_BW,"
TAX_RATE_FLOW = "OECD.ELS.JAI,DSD_TAXBEN_PTR@DF_PTRUB,1.0"

# Health-account category codes, including the variants that the provider has used.
PHARMA_CODES = ["HC51", "HC5_1", "HC.5.1"]
HOSPITAL_CODES = ["HC3", "HC.3"]
PREVENTION_CODES = ["HC6", "HC.6"]

# Stored indicator names mapped to their unit and categories; an empty list selects the total.
EXPENDITURE_SERIES = {
    "health_expenditure_pct_gdp": ("PT_B1GQ", []),
    "health_expenditure_per_capita_eur_ppp": ("EUR_PPP_PS", []),
    "pharma_expenditure_per_capita_usd_ppp": ("USD_PPP_PS", PHARMA_CODES),
    "pharma_expenditure_pct_total": ("PT_EXP_HLTH", PHARMA_CODES),
    "hospital_expenditure_pct_total": ("PT_EXP_HLTH", HOSPITAL_CODES),
    "prevention_expenditure_pct_total": ("PT_EXP_HLTH", PREVENTION_CODES),
    "hospital_expenditure_per_capita_usd_ppp": ("USD_PPP_PS", HOSPITAL_CODES),
    "pharma_expenditure_pct_gdp": ("PT_B1GQ", PHARMA_CODES),
    "hospital_expenditure_pct_gdp": ("PT_B1GQ", HOSPITAL_CODES),
}

# European countries keyed by ISO 3166 code and sorted by name.
COUNTRY_NAMES = {
    "ALB": "Albania",
    "AND": "Andorra",
    "ARM": "Armenia",
    "AUT": "Austria",
    "AZE": "Azerbaijan",
    "BLR": "Belarus",
    "BEL": "Belgium",
    "BIH": "Bosnia and Herzegovina",
    "BGR": "Bulgaria",
    "HRV": "Croatia",
    "CYP": "Cyprus",
    "CZE": "Czechia",
    "DNK": "Denmark",
    "EST": "Estonia",
    "FIN": "Finland",
    "FRA": "France",
    "GEO": "Georgia",
    "DEU": "Germany",
    "GRC": "Greece",
    "HUN": "Hungary",
    "ISL": "Iceland",
    "IRL": "Ireland",
    "ITA": "Italy",
    "LVA": "Latvia",
    "LTU": "Lithuania",
    "LUX": "Luxembourg",
    "MLT": "Malta",
    "MCO": "Monaco",
    "MNE": "Montenegro",
    "NLD": "Netherlands",
    "MKD": "North Macedonia",
    "NOR": "Norway",
    "POL": "Poland",
    "PRT": "Portugal",
    "MDA": "Republic of Moldova",
    "ROU": "Romania",
    "RUS": "Russian Federation",
    "SMR": "San Marino",
    "SRB": "Serbia",
    "SVK": "Slovakia",
    "SVN": "Slovenia",
    "ESP": "Spain",
    "SWE": "Sweden",
    "CHE": "Switzerland",
    "TUR": "Türkiye",
    "UKR": "Ukraine",
    "GBR": "United Kingdom",
}


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Return the health, demographic and economic indicators, one row per indicator and feed."""
    entries = [
        *((name, "who", code, None, None) for name, code in WHO_CODES.items()),
        *(
            (name, "worldbank", code, None, None)
            for name, code in WORLDBANK_CODES.items()
        ),
        *(
            (name, "expenditure", HEALTH_ACCOUNTS_FLOW, [unit], categories)
            for name, (unit, categories) in EXPENDITURE_SERIES.items()
        ),
        (
            "obesity_or_overweight_population",
            "body_weight",
            BODY_WEIGHT_FLOW,
            None,
            None,
        ),
        ("ptr", "tax_rate", TAX_RATE_FLOW, None, None),
    ]
    return _create_dataframe(spark, entries, CATALOG_SCHEMA)


def standard_countries(spark: SparkSession) -> DataFrame:
    """Return the default country list, with columns ``iso3`` and ``country_name``."""
    return _create_dataframe(spark, COUNTRY_NAMES.items(), DIMENSION_SCHEMA)


def _create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    # Spark has size statistics for a DataFrame built from Arrow, so it can auto-broadcast it.
    columns = dict(zip(schema.names, zip(*rows)))
    return spark.createDataFrame(pa.table(columns), schema)
