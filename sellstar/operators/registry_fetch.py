"""Throttled, batched lookups at an external company registry.

The ids are spread over a fixed number of partitions and each Python worker
looks up its share in batches, pausing so that the whole job stays within the
registry's rate budget (``pause_every`` lookups per ``pause_seconds``, divided
evenly between the partitions). The caller supplies the fetch function, so
the same job runs against a live HTTP endpoint or a recorded one.

Responses should be written to a table once (``TableStore.append``) before any
further use: Spark may recompute a lost partition, and a recomputation repeats
its lookups.
"""

from __future__ import annotations

import http.client
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

from sellstar.schemas import RESPONSES

# A fetch function takes a batch of id rows (a pandas frame with at least a
# ``request_cnpj`` column) and returns one body per row (None on failure).
Fetch = Callable[[pd.DataFrame], list]

DEFAULT_BATCH = 100
DEFAULT_PAUSE_EVERY = 1000
DEFAULT_PAUSE_SECONDS = 10.0


def fetch_registry_batched(
    ids: DataFrame,
    fetch: Fetch,
    partitions: int = 8,
    batch_size: int = DEFAULT_BATCH,
    pause_every: int = DEFAULT_PAUSE_EVERY,
    pause_seconds: float = DEFAULT_PAUSE_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """``(request_cnpj, body)`` for every id row; ``body`` NULL when a lookup failed."""
    per_partition = max(1, pause_every // max(1, partitions))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done_since_pause = 0
        for frame in frames:
            for start in range(0, len(frame), batch_size):
                batch = frame.iloc[start:start + batch_size]
                if done_since_pause >= per_partition:  # only while ids remain
                    sleep(pause_seconds)
                    done_since_pause = 0
                bodies = list(fetch(batch))
                yield pd.DataFrame(
                    {"request_cnpj": batch["request_cnpj"].astype(str).tolist(), "body": bodies}
                )
                done_since_pause += len(batch)

    spread = ids.repartition(partitions, "request_cnpj")
    return spread.mapInPandas(run, RESPONSES)


def http_fetch(
    url_template: str,
    headers: dict | None = None,
    timeout: float = 50.0,
    attempts: int = 1,
    retry_delay: float = 5.0,
    in_flight: int = 12,
) -> Fetch:
    """A fetch function calling ``url_template.format(cnpj=...)`` for each id.

    Up to ``in_flight`` requests of a batch run at once in each partition. A
    response is kept as text; a network error, a timeout, an error status, a
    response that breaks off or one that is not UTF-8 gives None for its id after
    ``attempts`` tries.
    """

    def one(cnpj: str) -> str | None:
        for attempt in range(attempts):
            try:
                req = urllib.request.Request(url_template.format(cnpj=cnpj), headers=headers or {})
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return resp.read().decode("utf-8")
            except (OSError, http.client.HTTPException, UnicodeDecodeError):
                if attempt + 1 < attempts:
                    time.sleep(retry_delay)
        return None

    def fetch(batch: pd.DataFrame) -> list:
        with ThreadPoolExecutor(max_workers=in_flight) as pool:
            return list(pool.map(one, batch["request_cnpj"]))

    return fetch


def recorded_fetch(column: str = "recorded_body") -> Fetch:
    """A fetch function answering from a column carried with the ids (a replay)."""

    def fetch(batch: pd.DataFrame) -> list:
        return [None if (b is None or (isinstance(b, float) and b != b)) else b for b in batch[column]]

    return fetch


__all__ = ["fetch_registry_batched", "http_fetch", "recorded_fetch"]
