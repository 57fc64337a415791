"""Fetching a paged JSON directory API in parallel on the executors.

Pages are requested in *waves*: each open feed gets the next ``wave_pages`` page numbers,
the requests are spread over tasks, and each task fetches its pages through a transport
(HTTP by default). After a wave, a feed is finished at its first empty page, or stopped at its
first error: a failed request, or a page that is not a JSON array. Other feeds get another wave. Every
response is appended to the run's response table, so a lost executor only repeats its own
wave's pages, and nothing but one small row per feed reaches the driver between waves.
"""

from __future__ import annotations

import datetime as _dt
import json
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions import jsontext as J
from brewlake.session import ship_package

RESPONSE_SCHEMA = (
    "feed_id long, page int, http_status int, body string, fetched_at timestamp, error string"
)


class FeedError(RuntimeError):
    """A feed that gave an error before its first empty page; all responses were stored before."""


class HttpTransport:
    """``GET <base_url>?page=<n>&per_page=<k>`` with a timeout; picklable for executors."""

    def __init__(self, timeout_s: float = 30.0):
        self.timeout_s = timeout_s

    def __call__(self, base_url: str, page: int, per_page: int) -> tuple[int | None, str | None, str | None]:
        url = f"{base_url}?page={page}&per_page={per_page}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), str(e)
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


def _is_array(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body or ""), list)
    except ValueError:
        return False


def _fetcher(transport):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for feed_id, base_url, per_page, page in zip(b["feed_id"], b["base_url"], b["per_page"], b["page"]):
                status, body, err = transport(base_url, int(page), int(per_page))
                if err is None:
                    err = None if status == 200 and _is_array(body) else f"status {status}" if status != 200 else "not a JSON array"
                out.append((int(feed_id), int(page), status, body, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), err))
            yield pd.DataFrame(out, columns=["feed_id", "page", "http_status", "body", "fetched_at", "error"])
    return run


def fetch_pages(spark: SparkSession, feeds: DataFrame, transport, root: str, wave_pages: int = 8, keep_errors: bool = False) -> DataFrame:
    """Fetch every feed's pages until its first empty page; returns all responses recorded.

    ``feeds`` has ``feed_id``, ``base_url`` and ``per_page``. ``root`` is a fresh folder that
    receives the responses of each wave. An error before a feed's first empty page ends that feed
    and raises :class:`FeedError` once the others are done; with ``keep_errors`` it is only recorded
    in the column ``error``.
    """
    ship_package(spark)
    state = feeds.select("feed_id", "base_url", "per_page", F.lit(1).alias("next_page"))
    waves, failed = 0, []
    while open_feeds := state.collect():
        reqs = spark.createDataFrame(open_feeds).select(
            "feed_id", "base_url", "per_page",
            F.explode(F.sequence(F.col("next_page"), F.col("next_page") + wave_pages - 1)).alias("page"),
        )
        reqs = reqs.repartition(max(1, min(len(open_feeds) * wave_pages, spark.sparkContext.defaultParallelism * 4)))
        wave_path = f"{root}/wave={waves:05d}-{uuid.uuid4().hex[:8]}"
        reqs.mapInPandas(_fetcher(transport), RESPONSE_SCHEMA).write.parquet(wave_path)
        got = spark.read.parquet(wave_path)
        ends = got.groupBy("feed_id").agg(
            F.min(F.when(J.array_length("body") == 0, F.col("page"))).alias("end"),
            F.min(F.when(F.col("error").isNotNull(), F.col("page"))).alias("err"),
        )
        failed += [r.feed_id for r in ends.filter("err < coalesce(end, err + 1)").select("feed_id").collect()]
        state = spark.createDataFrame(open_feeds).join(ends, "feed_id", "left").filter(
            F.col("end").isNull() & F.col("err").isNull()
        ).select("feed_id", "base_url", "per_page", (F.col("next_page") + wave_pages).alias("next_page"))
        waves += 1
    if failed and not keep_errors:
        raise FeedError(f"feeds that ended with an error: {sorted(failed)}; their responses are in {root}")
    return spark.read.parquet(root).drop("wave") if waves else spark.createDataFrame([], RESPONSE_SCHEMA)
