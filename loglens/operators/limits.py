"""What a limit on requests would have refused."""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def refused_requests(requests: DataFrame, key: str, second: str, limit: int, span_seconds: int) -> DataFrame:
    """Per key: ``requests``, how many of them are ``refused``, and ``first_refused``, the second of the first.

    A request is refused if ``limit`` others of its key were allowed less than
    ``span_seconds`` before it or in the same second; refused ones do not count
    against the limit. Each verdict depends on the earlier ones, so a key is read in
    order, but as one row for each second with requests: a client that sends
    a third of all traffic is at most 86,400 rows a day. Only requests inside
    the current span are held in memory. Rows without key or second are left out.
    """
    counts = requests.dropna(subset=[key, second]).groupBy(key, second).agg(F.count(F.lit(1)).alias("n"))
    names = [key, "requests", "refused", "first_refused"]
    schema = pa.schema([(key, pa.string()), *[(name, pa.int64()) for name in names[1:]]])

    def judge(batches):
        current, allowed, held = None, deque(), 0
        for batch in batches:
            done = []
            for name, at, n in zip(*[column.to_pylist() for column in batch.columns]):
                if current is None or name != current[key]:
                    if current:
                        done.append(current)
                    current, held = dict.fromkeys(names, 0) | {key: name, "first_refused": None}, 0
                    allowed.clear()
                while allowed and at - allowed[0][0] >= span_seconds:
                    held -= allowed.popleft()[1]
                taken = min(n, limit - held)
                if taken:
                    allowed.append((at, taken))
                    held += taken
                if taken < n and current["first_refused"] is None:
                    current["first_refused"] = at
                current["requests"] += n
                current["refused"] += n - taken
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current], schema)

    ordered = counts.repartition(key).sortWithinPartitions(key, second)
    return ordered.mapInArrow(judge, f"`{key}` string, requests long, refused long, first_refused long")
