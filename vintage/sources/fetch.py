"""Fetching forecast responses on the executors.

``fetch_responses`` sends one GET per request row from inside ``mapInPandas``,
so requests spread over as many tasks as asked for and no response passes
through the Spark driver.  The transport is a parameter: ``HttpTransport`` for
the live API, or any picklable callable taking the request parameters and
returning ``(http_status, body)``; a timeout gives ``(None, None)``.  There is no
retry, as a retried task would repeat requests: land the responses once with
``land_responses`` and decode only the landed copy.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = "response_id bigint, city string, requested_at timestamp_ntz, http_status int, body string"
REQUEST_COLUMNS = ("latitude", "longitude", "hourly", "past_days", "forecast_days", "timezone")


class HttpTransport:
    """GET ``base_url`` with the request parameters; ``timeout`` seconds, no retry.
    An HTTP error returns its status and body; a timeout or connection failure
    returns ``(None, None)``."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url
        self.timeout = timeout

    def __call__(self, params: dict) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


class ReplayTransport:
    """Answers requests from recorded responses keyed by (latitude, longitude);
    an unknown location answers as a timeout.  For replays and tests."""

    def __init__(self, answers: dict[tuple[float, float], tuple[int | None, str | None]]):
        self.answers = dict(answers)

    def __call__(self, params: dict) -> tuple[int | None, str | None]:
        return self.answers.get((params["latitude"], params["longitude"]), (None, None))


class RecordedResponses:
    """Answers requests with recorded responses of a whole table, joined by city, so that
    past days can be run again.  Each response keeps its id and its time."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def answer(self, requests: DataFrame) -> DataFrame:
        """Every recorded response of the cities that ``requests`` ask for."""
        return self.responses.join(requests.select("city").distinct(), "city", "left_semi")


def _fetcher(transport: Callable[[dict], tuple[int | None, str | None]]):
    def fetch(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                params = {k: getattr(row, k) for k in REQUEST_COLUMNS}
                if any(params[k] is None or (isinstance(params[k], float) and params[k] != params[k]) for k in ("latitude", "longitude")):
                    # A request without coordinates fails without being sent.
                    status, body = 400, json.dumps({"error": True, "reason": "missing coordinates"})
                else:
                    status, body = transport(params)
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((int(row.response_id), row.city, now, status, body))
            yield pd.DataFrame(out, columns=["response_id", "city", "requested_at", "http_status", "body"])

    return fetch


def fetch_responses(
    requests: DataFrame, transport: Callable[[dict], tuple[int | None, str | None]], tasks: int, run_id: int
) -> DataFrame:
    """One response row per request (one request per station), fetched by
    ``tasks`` parallel tasks.  ``response_id`` is a 64-bit hash of the run id
    and the station, so it is stable if a task is re-run."""
    from pyspark.sql import functions as F

    numbered = requests.withColumn("response_id", F.xxhash64(F.lit(run_id), F.col("city")))
    return numbered.repartition(tasks).mapInPandas(_fetcher(transport), RESPONSE_SCHEMA)


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and read them back; decode only this copy."""
    responses.write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.parquet(path)
