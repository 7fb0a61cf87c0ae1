"""HTTP transport for individual requests. This code runs on the executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.request import Request as HttpRequest
from urllib.request import urlopen

import pyarrow as pa

from annuary.session import portable

# Timeouts in seconds. Paginated requests get longer, but must not block a task indefinitely.
TIMEOUTS = {
    "who": 60,
    "worldbank": 120,
    "expenditure": 30,
    "body_weight": 30,
    "tax_rate": 30,
}

RESPONSE_SCHEMA = (
    "feed string, indicator string, request_no int, url string, "
    "http_status int, body string, error string"
)

_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "indicator": pa.string(),
        "request_no": pa.int32(),
        "url": pa.string(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
_RESPONSES_PER_BATCH = 32


class Request(NamedTuple):
    feed: str
    indicator: str
    request_no: int
    url: str
    timeout: float


class Response(NamedTuple):
    http_status: int | None
    body: str | None


Transport = Callable[[Request], Response]


def http_get(request: Request) -> Response:
    """Send a GET request (the default transport). HTTP errors are returned, not raised."""
    try:
        response = urlopen(
            HttpRequest(request.url, headers={"User-Agent": "annuary"}),
            timeout=request.timeout,
        )
    except HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return Response(
            response.status, response.read().decode(charset, errors="replace")
        )


@portable
def answer_requests(
    transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send requests sequentially, yielding responses in small batches to limit memory use.

    A request that raises is recorded with a null status and its error, and the task continues.
    """
    for batch in batches:
        for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
            rows = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
            for row in rows:
                request = Request(**row, timeout=TIMEOUTS[row["feed"]])
                try:
                    row["http_status"], row["body"] = transport(request)
                except Exception as error:
                    row["error"] = repr(error)
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_RESPONSE_SCHEMA)
