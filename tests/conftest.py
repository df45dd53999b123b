import math
import os
import tempfile

import duckdb
import pytest

from txnrisk.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", shuffle_partitions=8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


def duck(folder: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _key(v):
    if isinstance(v, float):
        return "nan" if v != v else round(v, 4) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def canon(rows):
    """Rows in a canonical order (by values rounded to 4 places)."""
    return sorted((tuple(r) for r in rows), key=lambda r: repr(_key(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if a != a or b != b:
            return a != a and b != b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return _key(a) == _key(b)


def same_rows(got, want) -> bool:
    """Equal as multisets of rows, floats within 1e-9."""
    g, w = canon(got), canon(want)
    return len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w))
