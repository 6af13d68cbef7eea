"""Fetchers for monthly windows. A fetcher maps a DataFrame of windows to their responses."""

import http.client
import string
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    current_timestamp,
    lit,
    url_encode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from spendlens.operators.windows import WINDOW_KEY
from spendlens.sources.landing import get_latest_response_ids
from spendlens.storage.scratch import materialize, materialize_for_join

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetcher = Callable[[DataFrame], DataFrame]

# Query string template for the provider's export service.
EXPORT_QUERY = (
    "org_id={org_id}&vendor_id={vendor_id}&type_id={type_id}"
    "&timabil_fra={from_text}&timabil_til={to_text}"
)
TIMEOUT_SECONDS = 120
# Backoff delays for retries after rate limiting, server errors or connection failures.
RETRY_SECONDS = (2, 10)

_RESPONSE_TYPE = pa.struct(
    {"http_status": pa.int32(), "content_type": pa.string(), "content": pa.binary()}
)


def recorded_fetcher(responses: DataFrame) -> Fetcher:
    """Return a fetcher that replays the latest recorded response for each window."""

    def fetch(windows: DataFrame) -> DataFrame:
        latest_ids = get_latest_response_ids(responses, WINDOW_KEY).join(
            windows, WINDOW_KEY, "left_semi"
        )
        return responses.join(
            materialize_for_join(latest_ids.select("response_id")),
            "response_id",
            "left_semi",
        )

    return fetch


def url_fetcher(
    url: str, connections: int = 8, headers: dict[str, str] | None = None
) -> Fetcher:
    """Return a fetcher that downloads windows on the executors, at most ``connections`` at a time.

    ``url`` is the export service endpoint, or a template with placeholders for window columns, such
    as ``file:///mirror/{window_label}``. Responses are materialized immediately, so losing an
    executor cannot trigger a re-download that gives downstream steps different content.
    """
    template = url if "{" in url else f"{url}{'&' if '?' in url else '?'}{EXPORT_QUERY}"

    def download_batch(urls: pa.Array) -> pa.Array:
        return pa.array(
            (download(window_url, headers or {}) for window_url in urls.to_pylist()),
            _RESPONSE_TYPE,
        )

    def fetch(windows: DataFrame) -> DataFrame:
        download_udf = arrow_udf(
            download_batch, from_arrow_type(_RESPONSE_TYPE)
        ).asNondeterministic()
        responses = windows.repartition(connections).select(
            xxhash64(*WINDOW_KEY).alias("response_id"),
            *WINDOW_KEY,
            current_timestamp().alias("fetched_at"),
            download_udf(fill_template(template)).alias("reply"),
        )
        return materialize(responses.select("*", "reply.*").drop("reply"))

    return fetch


def fill_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder with its URL-encoded value (empty for null)."""
    parts = []
    for literal, column, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(url_encode(col(column).cast("string")))
    return concat_ws("", *parts)


def download(url: str, headers: dict[str, str]) -> dict:
    """Download a URL, retrying transient failures.

    Returns ``http_status``, ``content_type`` and ``content`` where available.
    """
    request = urllib.request.Request(url, headers=headers)
    for delay in (0, *RETRY_SECONDS):
        time.sleep(delay)
        response, is_retryable = _try_request(request)
        if not is_retryable:
            break
    return response


def _try_request(request: urllib.request.Request) -> tuple[dict, bool]:
    """Send the request once and return ``(response, is_retryable)``."""
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            body = {
                "content_type": response.headers.get("Content-Type"),
                "content": response.read(),
            }
            return {"http_status": response.status or 200} | body, False
    except urllib.error.HTTPError as error:
        return {"http_status": error.code}, error.code == 429 or error.code >= 500
    except (OSError, http.client.HTTPException):
        return {}, request.type != "file"
