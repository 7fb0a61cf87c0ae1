"""Build the requests for an indicator catalogue and find those that are still pending."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    collect_list,
    count_distinct,
    flatten,
    lit,
    map_from_arrays,
    posexplode,
    printf,
    sort_array,
    struct,
    transform,
    when,
)

from annuary.model import FEEDS, REQUEST_KEY
from annuary.operators.frames import explode_range
from annuary.sources.payloads import get_latest_envelopes
from annuary.storage.scratch import materialize

TOTAL_CATEGORY = "_T"

# The smallest page count that overflows ``request_no``.
_PAGE_COUNT_LIMIT = 2**31

# Each feed's request URL, in the format documented by its provider.
_CUBE_FORMAT_PARAMS = "dimensionAtObservation=AllDimensions&format=jsondata"
_URL_TEMPLATES = {
    "who": "{who}/{code}",
    "worldbank": (
        "{worldbank}/country/{areas}/indicator/{code}"
        "?format=json&date={years}&per_page=1000&page={page}"
    ),
    "expenditure": (
        "{sdmx}/{code}/.A.EXP_HEALTH.{unit}._T..{category}.._T...?startPeriod=2015&"
        + _CUBE_FORMAT_PARAMS
    ),
    "body_weight": "{sdmx}/{code}/.A..._T..MSRD+SR?startPeriod=2010&"
    + _CUBE_FORMAT_PARAMS,
    "tax_rate": "{sdmx}/{code}/...AW67.C_C2..AW67+_Z..M2.YES.NO.NO...A?"
    + _CUBE_FORMAT_PARAMS,
}


@dataclass(frozen=True)
class Endpoints:
    """The providers' base URLs and the year range for World Bank requests."""

    who: str = "https://ghoapi.azureedge.net/api"
    worldbank: str = "https://api.worldbank.org/v2"
    sdmx: str = "https://sdmx.oecd.org/public/rest/data"
    years: str = "1960:2024"


# Reserved domains that don't resolve, for plans that are reviewed rather than executed.
EXAMPLE_ENDPOINTS = Endpoints(
    who="https://gho.example/api",
    worldbank="https://bank.example/v2",
    sdmx="https://sdmx.example/data",
)


def build_initial_requests(catalog: DataFrame) -> DataFrame:
    """Build the requests that don't depend on an earlier response.

    Each catalogue entry has one request, except expenditure entries, which have a candidate per
    unit and category. Candidates are numbered in priority order: by unit, then by category.
    """
    has_categories = array_size("categories") > 0
    categories = when(has_categories, col("categories")).otherwise(
        lit([TOTAL_CATEGORY])
    )

    def build_candidate(unit: Column, category: Column) -> Column:
        category_code = when(category != "", category).otherwise(TOTAL_CATEGORY)
        return struct(unit.alias("unit"), category_code.alias("category"))

    def build_unit_candidates(unit: Column) -> Column:
        return transform(categories, lambda category: build_candidate(unit, category))

    candidates = when(
        col("feed") == "expenditure",
        flatten(transform(array_compact("units"), build_unit_candidates)),
    ).otherwise(array(lit(None)))
    return (
        catalog.filter(col("feed").isin(*FEEDS))
        .select("*", posexplode(candidates).alias("position", "alternative"))
        .withColumn("request_no", col("position") + 1)
        .select(*REQUEST_KEY, "provider_code", "alternative.*")
    )


def build_pagination_requests(catalog: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Build requests for page 2 onwards from the page counts of the latest, non-empty first pages.

    First pages reported by :func:`find_invalid_page_counts` are skipped.
    """
    pages = col("pages")
    multi_page_df = _get_reported_page_counts(catalog, envelopes).filter(
        (pages >= 2) & (pages < _PAGE_COUNT_LIMIT)
    )
    return explode_range(
        multi_page_df, "request_no", lit(2), pages.try_cast("int")
    ).drop("pages")


def find_invalid_page_counts(catalog: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return the first-page requests whose reported ``pages`` would overflow ``request_no``."""
    return _get_reported_page_counts(catalog, envelopes).filter(
        col("pages") >= _PAGE_COUNT_LIMIT
    )


def with_urls(
    requests: DataFrame, countries: DataFrame, endpoints: Endpoints
) -> DataFrame:
    """Build each request's URL and return ``feed``, ``indicator``, ``request_no`` and ``url``."""
    url_fields = {
        "code": col("provider_code"),
        "unit": col("unit"),
        "category": col("category"),
        "page": col("request_no"),
        "areas": countries.agg(
            array_join(sort_array(collect_list("iso3")), ";")
        ).scalar(),
    }
    placeholders = {
        name: f"%{position}$s" for position, name in enumerate(url_fields, 1)
    }
    escaped_settings = {
        name: value.replace("%", "%%") for name, value in vars(endpoints).items()
    }
    url_formats = [
        template.format(**placeholders, **escaped_settings)
        for template in _URL_TEMPLATES.values()
    ]
    url_format = map_from_arrays(lit(list(_URL_TEMPLATES)), lit(url_formats))[
        col("feed")
    ]
    return requests.select(
        *REQUEST_KEY, printf(url_format, *url_fields.values()).alias("url")
    )


def find_pending_requests(requests: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Return requests whose latest payload is ``absent`` or ``broken``, with that ``reason``."""
    return (
        requests.join(envelopes.select(*REQUEST_KEY, "broken"), REQUEST_KEY, "left")
        .filter("broken IS NOT FALSE")
        .withColumn("reason", when(col("broken"), "broken").otherwise("absent"))
        .drop("broken")
    )


def build_resume_plan(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return every pending request with its attempt count and last attempt time.

    A first page with an invalid page count is also pending, with reason ``impossible_page_count``.
    """
    envelopes = materialize(get_latest_envelopes(payloads))
    planned_requests = build_initial_requests(catalog).unionByName(
        build_pagination_requests(catalog, envelopes)
    )
    attempt_stats = payloads.groupBy(REQUEST_KEY).agg(
        count_distinct("payload_id").alias("n_attempts"),
        F.max("fetched_at").alias("last_attempt"),
    )
    invalid_page_counts = find_invalid_page_counts(catalog, envelopes)
    pending_requests = find_pending_requests(
        planned_requests.select(REQUEST_KEY), envelopes
    ).unionByName(
        invalid_page_counts.select(
            *REQUEST_KEY, lit("impossible_page_count").alias("reason")
        )
    )
    return pending_requests.join(attempt_stats, REQUEST_KEY, "left").fillna(
        {"n_attempts": 0}
    )


def _get_reported_page_counts(catalog: DataFrame, envelopes: DataFrame) -> DataFrame:
    first_pages = envelopes.filter(
        "feed = 'worldbank' AND request_no = 1 AND n_records > 0"
    )
    return build_initial_requests(catalog).join(
        first_pages.select(*REQUEST_KEY, "pages"), REQUEST_KEY
    )
