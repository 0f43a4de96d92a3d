import datetime
import math


def normalize(rows, digits=9):
    """Order-free comparable form of result rows (floats to ``digits`` significant)."""
    out = []
    for row in rows:
        values = []
        for x in row:
            if isinstance(x, float) and math.isfinite(x):
                x = float(f"{x:.{digits}g}")
            if isinstance(x, datetime.datetime) and x.tzinfo:
                x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            values.append(x)
        out.append(tuple(values))
    return sorted(out, key=repr)


def collect(df):
    return normalize(tuple(r) for r in df.collect())
