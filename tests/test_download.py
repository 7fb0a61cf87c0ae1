"""Test request planning, downloading and landing, using a fake provider and synthetic responses."""

from email.message import Message
from io import BytesIO
from urllib.error import HTTPError

from annuary.model import CATALOG_SCHEMA
from annuary.session import portable
from annuary.sources import files, transport
from annuary.sources.download import Downloader
from annuary.sources.requests import Endpoints, build_initial_requests, with_urls
from annuary.sources.standard import standard_catalog, standard_countries
from annuary.sources.transport import Request, Response, http_get
from annuary.storage.table import KeyedTable
from tests.bodies import make_page_body, make_who_body
from tests.support import assert_rows, make_df

PAGE = make_page_body(3, ("ESP", "2019", 1))
RECORDS = make_who_body(("ESP", 2019, 1))
CATALOG_ENTRIES = [
    ("paged", "worldbank", "P", None, None),
    ("flaky", "who", "F", None, None),
    ("cube", "tax_rate", "C", None, None),
]


@portable
def provider(call_log, is_down):
    def handle_request(request):
        with open(call_log, "a") as log_file:
            log_file.write(
                f"{request.indicator} {request.request_no} {request.timeout}\n"
            )
        if request.indicator == "flaky" and is_down:
            raise TimeoutError("no answer")
        return Response(
            200, {"paged": PAGE, "flaky": RECORDS}.get(request.indicator, "{}")
        )

    return handle_request


def test_candidate_requests_are_ordered_by_unit_then_category(spark):
    entries = [
        ("both", "expenditure", "C", ["A", None, "B"], ["X", "", None]),
        ("total", "expenditure", "C", ["A", "A"], []),
        ("no units", "expenditure", "C", None, ["X"]),
        ("plain", "who", "C", ["A", "B"], None),
        ("unknown", "WHO", "C", None, None),
    ]
    requests = build_initial_requests(make_df(spark, entries, CATALOG_SCHEMA))
    combinations = [(unit, category) for unit in "AB" for category in ("X", "_T", "_T")]
    assert_rows(
        requests.select("indicator", "request_no", "unit", "category"),
        [
            *(
                ("both", request_no, *pair)
                for request_no, pair in enumerate(combinations, 1)
            ),
            ("total", 1, "A", "_T"),
            ("total", 2, "A", "_T"),
            ("plain", 1, None, None),
        ],
    )


def test_standard_catalog_builds_requests_for_public_providers(spark):
    requests = build_initial_requests(standard_catalog(spark))
    plan = with_urls(requests, standard_countries(spark), Endpoints())
    counts = {
        "who": 9,
        "worldbank": 19,
        "expenditure": 19,
        "body_weight": 1,
        "tax_rate": 1,
    }
    assert_rows(plan.groupBy("feed").count(), counts.items())
    url = plan.filter("indicator = 'population'").first().url
    assert url.startswith("https://api.worldbank.org/v2/country/ALB;AND;")
    assert url.endswith(
        "/indicator/SP.POP.TOTL?format=json&date=1960:2024&per_page=1000&page=1"
    )
    assert url.count(";") == 46


def test_download_paginates_records_failures_and_resumes(
    spark, countries, folder, tmp_path
):
    catalog = make_df(spark, CATALOG_ENTRIES, CATALOG_SCHEMA)
    call_log = tmp_path / "calls"
    downloader = Downloader(
        folder / "landing", provider(call_log, is_down=True), connections=2
    )
    downloader.download(catalog, countries)
    assert_rows(
        downloader.read().select(
            "indicator", "request_no", "http_status", "body", "error"
        ),
        [
            *(("paged", page, 200, PAGE, None) for page in (1, 2, 3)),
            ("flaky", 1, None, None, "TimeoutError('no answer')"),
            ("cube", 1, 200, "{}", None),
        ],
    )

    retry_downloader = Downloader(folder / "landing", provider(call_log, is_down=False))
    retry_downloader.download(catalog, countries, resume=True)
    assert retry_downloader.read().select("payload_id").distinct().count() == 6
    calls = sorted(call_log.read_text().splitlines())
    assert calls == [
        "cube 1 30",
        *["flaky 1 60"] * 2,
        *(f"paged {page} 120" for page in (1, 2, 3)),
    ]


def test_http_errors_are_returned_as_responses(monkeypatch):
    def raise_http_error(request, timeout):
        body = BytesIO(f"später, {timeout}".encode())
        raise HTTPError(request.full_url, 503, "busy", Message(), body)

    monkeypatch.setattr(transport, "urlopen", raise_http_error)
    assert http_get(Request("who", "x", 1, "https://gho.example/x", 60)) == (
        503,
        "später, 60",
    )


def test_file_ingestion_preserves_bytes_and_is_idempotent(folder, tmp_path):
    documents = {1: '{\r\n "a": "é"\r\n}\n', 2: "<html>\n", -3: "<html>\n"}
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "notes.txt").write_text("not a response")
    for payload_id, text in documents.items():
        (tmp_path / "files" / f"{payload_id}.json").write_bytes(text.encode())
    table = KeyedTable(folder / "table", files.DOCUMENTS_SCHEMA, ["payload_id"])
    for _ in range(2):
        files.ingest_documents((folder / "files").path, table)
    assert_rows(table.read(), documents.items())
    fingerprints = files.fingerprint_documents(table.read()).drop("body_sha256")
    assert_rows(fingerprints, [(1, 17, True), (2, 7, False), (-3, 7, False)])
