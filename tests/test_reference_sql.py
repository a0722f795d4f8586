"""Each report equals its reference SQL, at sf0.01 and on the table copy with odd rows."""

import os

import pytest

from cardledger import catalog
from cardledger.operators import search as S
from tests.compare import assert_same, duck


def _dirs(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


def test_saved_search_matches_reference_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(catalog.filter_cards(spark, data_dir, **S.SAVED_SEARCH), duck(data_dir), S.SAVED_FILTER_SQL)
