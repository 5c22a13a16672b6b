"""The warehouse of dated listings: right whatever the order of loads."""

import pytest
from brewlayer.plans import warehouse
from brewlayer.plans.common import listing

from .conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listings_match_reference_sql_and_places_share_keys(spark, scale):
    root = data_dir(scale)
    found = warehouse.warehouse_star_load(spark, root).cache()
    assert_same_rows(found.drop("place_key"), duck(root), warehouse.DATED_LISTINGS_SQL)
    places = found.select("place_key", *warehouse.PLACE).distinct()
    assert places.where("place_key IS NULL").count() == 0
    assert places.count() == places.select("place_key").distinct().count() == places.select(*warehouse.PLACE).distinct().count()
