"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tidemark.operators import reference_sql
from tidemark.plans import queries

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _roots():
    base = data_dir()
    found = [os.path.join(base, f) for f in FOLDERS if os.path.isdir(os.path.join(base, f))]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(odd) and odd not in found:
        found.append(odd)
    return found


@pytest.mark.parametrize("root", _roots(), ids=os.path.basename)
@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference(spark, name, root):
    df = getattr(queries, name)(spark, root)
    assert_same_rows(df, duck(root), reference_sql.statement(name))
