"""Every job that has DuckDB SQL beside it must return the same rows as that SQL."""

import importlib
import os
import pkgutil

import pytest

import tidemark.plans
from tests.helpers import assert_same_rows, duck_frame


def _pairs():
    for info in pkgutil.iter_modules(tidemark.plans.__path__):
        mod = importlib.import_module(f"tidemark.plans.{info.name}")
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                job = getattr(mod, name[:-4].lower(), None)
                if callable(job) and job.__module__ == mod.__name__:
                    yield pytest.param(job, value, id=f"{info.name}.{job.__name__}")


PAIRS = list(_pairs())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_duckdb(spark, job, sql, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, data_dir), duck_frame(data_dir, sql), rel=1e-7, abs_tol=1e-9)
