"""Decoding collector event bodies (raw bytes) to text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_body(body: Column, charset: str = "UTF-8") -> Column:
    """Body bytes as text; decoding never fails.

    For UTF-8 every maximal ill-formed byte sequence becomes one U+FFFD and
    valid text is left as it is. Spark's decoder fails on bytes that another
    charset lacks, so Python's codec of that name takes those.
    """
    if charset.replace("-", "").upper() == "UTF8":
        return F.make_valid_utf8(body.cast("string"))

    @F.arrow_udf("string")
    def decoded(bodies: pa.Array) -> pa.Array:
        return pa.array([b if b is None else b.decode(charset, "replace") for b in bodies.to_pylist()], pa.string())

    return decoded(body)


def body_problem(body: Column) -> Column:
    """'empty', 'bad_utf8', or NULL for a non-empty well-formed UTF-8 body."""
    return (
        F.when(F.octet_length(body) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(body.cast("string")), F.lit("bad_utf8"))
    )
