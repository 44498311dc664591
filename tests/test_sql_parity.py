"""Every query that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import logtide.plans
from conftest import assert_same, data_dir


def _cases():
    for info in pkgutil.iter_modules(logtide.plans.__path__):
        mod = importlib.import_module(f"logtide.plans.{info.name}")
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    yield pytest.param(mod, name, id=f"{info.name}.{name}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", list(_cases()))
def test_matches_reference_sql(spark, mod, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(mod, name)(spark, folder), folder, getattr(mod, f"{name.upper()}_SQL"))
