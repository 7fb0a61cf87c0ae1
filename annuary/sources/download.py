"""Run a catalog's requests in parallel and write the raw responses to a landing table."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    monotonically_increasing_id,
    sha2,
    zeroifnull,
)

from annuary.model import PAYLOADS_SCHEMA, REQUEST_KEY, STRING, build_schema
from annuary.sources.payloads import get_latest_envelopes, transport_failed
from annuary.sources.requests import (
    Endpoints,
    build_initial_requests,
    find_invalid_page_counts,
    build_pagination_requests,
    find_pending_requests,
    with_urls,
)
from annuary.sources.transport import (
    RESPONSE_SCHEMA,
    Transport,
    answer_requests,
    http_get,
)
from annuary.storage.filesystem import Location
from annuary.storage.scratch import ScratchSpace

log = logging.getLogger(__name__)

LANDING_SCHEMA = build_schema(*PAYLOADS_SCHEMA, url=STRING, error=STRING)

CONNECTIONS = 8


@dataclass(frozen=True)
class Downloader:
    """Appends responses to a Parquet landing table. Reading the table triggers no requests.

    The table is partitioned by feed, so each decoder scans only its own responses. Use a new
    directory for every full download, because decoders also parse superseded responses.

    Attributes:
        landing: The landing table directory. Only one downloader may write to it at a time.
        transport: Sends one request; replace it to add retries, a proxy or authentication.
        endpoints: The providers' API endpoints.
        connections: Number of download tasks, each sending one request at a time. It doesn't
            scale with the cluster automatically, since the providers are public services.
    """

    landing: Location
    transport: Transport = http_get
    endpoints: Endpoints = Endpoints()
    connections: int = CONNECTIONS

    def download(
        self, catalog: DataFrame, countries: DataFrame, *, resume: bool = False
    ) -> None:
        """Send the initial requests, then fetch the remaining pages based on their page counts.

        With ``resume``, requests whose latest response is valid are skipped.
        """
        initial_requests_df = build_initial_requests(catalog)
        responses_df = get_latest_envelopes(
            self.read().filter("feed != 'worldbank' OR request_no = 1")
        )
        self._fetch(
            (
                find_pending_requests(initial_requests_df, responses_df)
                if resume
                else initial_requests_df
            ),
            countries,
        )

        with ScratchSpace(self.landing.spark) as scratch:
            pages_df = scratch.save(
                get_latest_envelopes(self.read().filter("feed = 'worldbank'"))
            )
            if n_invalid := find_invalid_page_counts(catalog, pages_df).count():
                log.warning(
                    "%d downloads stop at a page count that is impossible", n_invalid
                )
            page_requests_df = build_pagination_requests(catalog, pages_df)
            self._fetch(
                (
                    find_pending_requests(page_requests_df, pages_df)
                    if resume
                    else page_requests_df
                ),
                countries,
            )

    def read(self) -> DataFrame:
        """Read all responses in the landing table."""
        self.landing.make_folder()
        reader = self.landing.spark.read.schema(LANDING_SCHEMA)
        return reader.parquet(self.landing.path).select(LANDING_SCHEMA.names)

    def _fetch(self, requests: DataFrame, countries: DataFrame) -> None:
        first_id = zeroifnull(self.read().agg(F.max("payload_id")).scalar()) + 1
        metadata_columns = {
            "payload_id": first_id + monotonically_increasing_id(),
            "fetched_at": current_timestamp(),
        }
        (
            with_urls(requests, countries, self.endpoints)
            .repartition(self.connections, *REQUEST_KEY)
            .mapInArrow(partial(answer_requests, self.transport), RESPONSE_SCHEMA)
            .withColumns(metadata_columns)
            .select(LANDING_SCHEMA.names)
            .write.parquet(self.landing.path, mode="append", partitionBy="feed")
        )


def build_request_log(landing_df: DataFrame) -> DataFrame:
    """Return one row per request sent, with its HTTP status, body SHA-256 and failure flag."""
    digest = sha2("body", 256).alias("body_sha256")
    return landing_df.select(
        *REQUEST_KEY, "http_status", digest, transport_failed().alias("failed")
    )
