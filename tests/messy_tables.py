"""Generate small random input tables with the edge cases their schemas and keys allow.

All data is synthetic, and much of it is intentionally malformed.
"""

from datetime import timedelta
from itertools import product
from random import Random

from annuary.model import CUBE_FEEDS, FEEDS, HEADLINE_INDICATORS, SOURCES
from annuary.sources import who
from tests.bodies import make_cube_body, make_page_body, make_payload, make_who_body
from tests.support import utc

COUNTRIES = [
    ("AAA", "Alpha", "North"),
    ("AAB", "ALPHA", "all"),
    ("BBB", "Côte d'Or, Rep.", None),
    ("CCC", " Padded Isle ", "unassigned"),
    ("DDDD", "Longcode", "North"),
    ("eee", "Lowercode", "North"),
]
DIMENSION = [
    ("AAA", "ALPHA"),
    ("007", "ALPHA"),
    ("A/%", "ALPHA "),
    ("BBB", "FORMER NAME"),
    ("DDDD", "LONGCODE"),
    ("", ""),
]

_CODES = ["AAA", "AAB", "BBB", "CCC", "DDDD", "eee"]
_EDGE_CASE_CODES = ["aaa", " BBB", "EEE", "ZZZ", "", None]
_NAMES = [
    "ALPHA",
    "ALPHA ",
    "CÔTE D'OR, REP.",
    "FORMER NAME",
    "LONGCODE",
    "alpha",
    "",
    "𝒜",
    "ｚ",
]
_INDICATORS = [
    *HEADLINE_INDICATORS,
    "x_measured",
    "x_self_reported",
    "ptr_aw67",
    "Émile",
    "",
]
_EDGE_CASE_YEARS = [
    "2019.0",
    " 2018\t",
    "2.019e3",
    "2019.5",
    "2019-Q1",
    "3e9",
    "-5",
    "1989",
    "",
    None,
]
_EDGE_CASE_VALUES = [
    "NaN",
    "inf",
    "1d",
    "1,5",
    "0x1p3",
    "+-1",
    ".5",
    "5.",
    "-0",
    " 7 ",
    "1e2",
    "",
    None,
]
_EDGE_CASE_JSON = [True, None, [], {}, [1], {"a": 1}, 2019.5, -3]
_EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "<html>",
    "{} {}",
    '{"value": {}}',
    "[1,[2]]",
]
_STEPS = [
    "extract_who",
    "extract_sdmx",
    "load_who",
    "integration_wide_sql",
    "publish_spark",
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _RandomDataGenerator(seed)
    catalog = generator.catalog()
    return {
        "countries": COUNTRIES,
        "dim_country": DIMENSION,
        "indicator_catalog": catalog[3:],
        "payloads": generator.payloads(catalog[:-3]),
        **{f"{source}_rows": generator.flat_rows(source) for source in SOURCES},
        **{
            f"staging_{source}": generator.panel(0.4, with_source=False)
            for source in SOURCES
        },
        "mart_long": generator.panel(0.9, with_source=True),
        "run_log": generator.run_log(),
    }


class _RandomDataGenerator(Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def code(self) -> str | None:
        return self.mostly(self.choice(_CODES), _EDGE_CASE_CODES)

    def number(self) -> float:
        return self.randint(-8, 200) / 4

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def catalog(self) -> list[tuple]:
        indicators = [*HEADLINE_INDICATORS, " population\t", "x", "ptr", ""]
        arrays = [None, [], ["A"], ["A", "B"], [None, "A", "A"], ["", None], ["100%"]]
        entries = [
            (
                indicator,
                feed,
                f"CODE %s {{{feed}}}",
                self.choice(arrays),
                self.choice(arrays),
            )
            for indicator, feed in product(indicators, [*FEEDS, "WHO"])
        ]
        return self.sample(entries, len(entries))

    def payloads(self, catalog: list[tuple]) -> list[tuple]:
        rows = []
        for indicator, feed, *_ in catalog:
            last_page = self.randint(
                1, 4 if feed in ("worldbank", "expenditure") else 2
            )
            for request_no in range(
                self.mostly(1, [0, -1, 2]), last_page + self.randint(1, 2)
            ):
                for _ in range(self.mostly(1, [0, 2, 2, 3], 0.25)):
                    body = self.body(self.mostly(feed, list(FEEDS), 0.03), last_page)
                    body = self.mostly(
                        body, [*_EDGE_CASE_BODIES, body[:-5], body + "x"], 0.08
                    )
                    status = self.mostly(200, [None, 399, 400, 503], 0.06)
                    day = self.randint(1, 2)
                    rows.append(
                        make_payload(
                            feed, indicator, body, request_no, status=status, day=day
                        )
                    )
        return self.with_copies(rows)

    def body(self, feed: str, last_page: int) -> str:
        if feed in CUBE_FEEDS:
            return self.cube()
        size = self.mostly(self.randint(1, 25), [0], 0.05)
        if feed == "worldbank":
            pages = self.mostly(
                last_page, [None, "n/a", str(last_page), 2.5, 0, 9], 0.1
            )
            return make_page_body(
                pages, *self.records(size, ["countryiso3code"], ["date"], ["value"])
            )
        alias_pairs = who.FIELD_ALIASES.values()
        fields = [
            self.mostly(pair, [pair[:1], pair[1:], [pair[0].lower()]], 0.4)
            for pair in alias_pairs
        ]
        return make_who_body(*self.records(size, *fields))

    def records(
        self, size: int, area_fields: list, year_fields: list, value_fields: list
    ) -> list[object]:
        def make_record() -> dict:
            year = self.randint(2017, 2020)
            fields = {
                **{
                    name: self.mostly(self.code(), _EDGE_CASE_JSON, 0.05)
                    for name in area_fields
                },
                **{
                    name: self.mostly(year, _EDGE_CASE_YEARS + _EDGE_CASE_JSON)
                    for name in year_fields
                },
                **{
                    name: self.mostly(
                        self.number(), _EDGE_CASE_VALUES + _EDGE_CASE_JSON
                    )
                    for name in value_fields
                },
            }
            return {
                name: value for name, value in fields.items() if self.random() < 0.95
            }

        return [self.mostly(make_record(), _EDGE_CASE_JSON, 0.03) for _ in range(size)]

    def cube(self) -> str:
        labels = ["MSRD", "SR", "AW67", "_Z", "Est", "", None]
        periods = [
            self.mostly(str(year), _EDGE_CASE_YEARS, 0.04)
            for year in (1989, 2018, 2019)
        ]
        dimensions = [
            ("REF_AREA", [self.code() for _ in range(3)]),
            ("TIME_PERIOD", periods),
            (self.mostly("KIND", ["REF_AREA", None], 0.05), self.sample(labels, 3)),
            ("BASIS", self.sample(labels, self.randint(0, 3))),
        ]
        dimensions = self.sample(dimensions, self.mostly(4, [0, 2, 3], 0.1))

        def make_obs_key() -> str:
            edge_cases = ["-1", "9", "9", "+1", "01", "x", "", "1.0", "4294967296"]
            length = self.mostly(4, [2, 5], 0.02)
            return ":".join(
                self.mostly(str(self.randrange(3)), edge_cases, 0.03)
                for _ in range(length)
            )

        def make_obs_array() -> object:
            value = self.mostly(self.number(), [None, "NaN", "2.5"])
            value = self.mostly(value, _EDGE_CASE_VALUES + _EDGE_CASE_JSON, 0.02)
            return self.mostly([value, 0], [[], None, 3], 0.04)

        return make_cube_body(
            {make_obs_key(): make_obs_array() for _ in range(self.randint(0, 14))},
            *dimensions,
        )

    def flat_rows(self, source: str) -> list[tuple]:
        rows = []
        for row_id in range(900):
            country_names = [
                "Alpha",
                "côte d'or, rep.　",
                "\x1cPadded Isle",
                "Longcode",
                "",
                None,
            ]
            country = (
                self.choice(country_names) if source == "worldbank" else self.code()
            )
            year = self.mostly(str(self.randint(2018, 2020)), _EDGE_CASE_YEARS)
            indicator = self.mostly(
                self.choice(_INDICATORS[9:]), ["\npopulation ", " ", None]
            )
            value = self.mostly(str(self.randint(1, 3) / 10), _EDGE_CASE_VALUES, 0.3)
            fields_by_source = {
                "who": (
                    country,
                    year,
                    indicator,
                    "F",
                    None,
                    value,
                    self.choice(_EDGE_CASE_VALUES),
                    None,
                ),
                "worldbank": (country, year, indicator, value),
                "sdmx": (country, year, indicator, value, self.choice(["E", None])),
            }
            batch_ts = utc(2025, self.randint(3, 5), 1) - timedelta(
                microseconds=self.randint(0, 1)
            )
            delay = timedelta(hours=self.choice([0, 24, 25, 14 * 24, 2000]))
            rows.append((row_id, *fields_by_source[source], batch_ts, batch_ts + delay))
        return self.with_copies(rows)

    def panel(self, density: float, with_source: bool) -> list[tuple]:
        rows = []
        edge_cases = [None, None, 0.0, -0.0, float("nan"), float("inf"), 5000.0]
        for key in product(
            _NAMES, [1989, 1990, 2000, *range(2012, 2023), 2025], _INDICATORS
        ):
            if self.random() < density:
                value = (
                    2.5
                    if key[2] == "Émile"
                    else self.mostly(self.number(), edge_cases, 0.08)
                )
                source = [self.choice([*SOURCES, "WHO"])] if with_source else []
                month = self.randint(1, 6 if with_source else 8)
                rows.append(
                    (*key, value, *source, utc(2024, month, 1, 0, 0, 0, 123456))
                )
        return rows

    def run_log(self) -> list[tuple]:
        rows = []
        for row_id in self.sample(range(5000), 700):
            start = utc(2024, 3, 1) + timedelta(minutes=20 * self.randrange(400))
            end = self.mostly(
                start + timedelta(microseconds=self.randint(-(10**6), 10**7)), [None]
            )
            schedule = self.mostly(1, [2, 3, -4, row_id], 0.5)
            step = self.mostly(self.choice(_STEPS), ["Extract_who", ""], 0.02)
            status = self.mostly("OK", ["ERROR", "ok", None])
            rows_out = self.mostly(
                self.randint(80, 120), [None, 0, 50, 200, 900, -5], 0.3
            )
            trace = self.choice(
                [None, "", "Traceback (x):\n  File\nos.TimeoutError: late\n"]
            )
            rows.append(
                (row_id, schedule, step, start, end, status, None, rows_out, trace)
            )
        return rows
