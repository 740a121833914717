"""Every job that has a reference query gives the same rows as DuckDB over
the same tables: at a small scale and on the odd-rows tables (nulls,
repeated rows, repeated keys)."""

import importlib

import pytest

from tests.compare import assert_same, data_dir, duck

MODULES = ["ads", "clicks", "custom", "fares", "logs", "rides", "shapes", "text"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"eventide.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(mod, name, id=f"{m}.{name[:-4].lower()}"))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("mod,const", _cases())
def test_matches_reference(spark, scale, mod, const):
    base, con = scale
    fn = getattr(mod, const[:-4].lower())
    assert_same(fn(spark, base), con, getattr(mod, const))
