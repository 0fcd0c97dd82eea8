"""Small DataFrames with the fixed table schemas, built from partial rows."""

from __future__ import annotations

import datetime as dt

from loanshelf.sources.tables import SCHEMAS


def frame(spark, name: str, rows: list[dict]):
    """Rows given as dicts; columns not named are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def copies_rows(text: str) -> list[dict]:
    """Parse 'itemnumber,biblionumber,home,holding,lost,damaged,notforloan,onloan,deleted_on' lines."""
    out = []
    for line in text.strip().splitlines():
        line = line.split("#")[0].rstrip()
        if not line:
            continue
        f = [x.strip() for x in line.split(",")]
        out.append(dict(itemnumber=int(f[0]), biblionumber=int(f[1]), homebranch=f[2] or None,
                        holdingbranch=f[3] or None, itemlost=int(f[4]) if f[4] else None,
                        damaged=int(f[5]) if f[5] else None, notforloan=int(f[6]) if f[6] else None,
                        onloan=dt.date.fromisoformat(f[7]) if f[7] else None,
                        deleted_on=dt.date.fromisoformat(f[8]) if len(f) > 8 and f[8] else None,
                        timestamp=dt.datetime(2017, 1, 1)))
    return out
