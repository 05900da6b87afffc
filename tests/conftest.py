from __future__ import annotations

from contextlib import chdir, nullcontext

import pytest

from homeworth.session import build_session
from homeworth.sources.scratch import clear_scratch
from tests.support import copy_data_with_overrides, force_large_table_mode, get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start outside the repository so that, as on a cluster, workers cannot import the package from the working directory.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(
            "local[*]",
            {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)


@pytest.fixture(params=["small", "huge"])
def either_route(spark, request):
    """Run a test twice: with the default size thresholds, and with lowered ones that force large-table code paths."""
    with force_large_table_mode(spark) if request.param == "huge" else nullcontext():
        yield


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def damaged_data(medium_data, tmp_path_factory):
    """Return a copy of the medium dataset with synthetic NaNs, nulls, edge-case strings and heavily skewed keys."""
    return copy_data_with_overrides(
        medium_data,
        tmp_path_factory.mktemp("damaged"),
        listings="""
            SELECT * REPLACE (
                if(row_id % 3 = 1, 'hot advert', assetid) AS assetid,
                if(row_id % 53 = 0, 'NaN', price) AS price,
                if(row_id % 59 = 0, 'NaN', unitprice) AS unitprice,
                if(row_id % 61 = 0, NULL, constructedarea) AS constructedarea,
                if(row_id % 67 = 0, NULL, hasparkingspace) AS hasparkingspace,
                if(row_id % 71 = 0, NULL, builttypeid_1) AS builttypeid_1,
                if(isduplex = 1, NULL, 0) AS hasgarden,
                3 AS amenityid,
                NULL::INT AS constructionyear,
                CASE WHEN row_id % 73 = 0 THEN 'NaN' WHEN row_id % 4 = 2 THEN -3.69873412
                     ELSE longitude END AS longitude,
                CASE WHEN row_id % 79 = 0 THEN NULL WHEN row_id % 4 = 2 THEN 40.42315837 ELSE latitude END AS latitude,
                CASE row_id % 83 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE cityname END AS cityname
            ) FROM listings""",
        zones="""
            SELECT * REPLACE (
                CASE right(locationid, 1) WHEN '3' THEN e' two\\nlines, "quoted" ' WHEN '7' THEN ''
                     ELSE locationname END AS locationname
            ) FROM zones
            UNION ALL SELECT 'copy of ' || locationid, 'Mirador bis', NULL, wkt
            FROM zones WHERE right(locationid, 1) = '4'""",
        addresses="""
            SELECT * REPLACE (
                if(cod_ndp % 31 = 0, NULL, via_clase) AS via_clase,
                CASE cod_ndp % 37 WHEN 0 THEN NULL WHEN 1 THEN '𝔸' WHEN 2 THEN 'ﬁ' ELSE via_nombre END AS via_nombre,
                if(cod_ndp % 41 = 0, 'NaN', barrio) AS barrio
            ) FROM addresses""",
        valuations="""
            SELECT * REPLACE (
                if(entry_id % 43 = 0, 'NaN', actual) AS actual, if(entry_id % 47 = 0, 'NaN', predicted) AS predicted
            ) FROM valuations
            UNION ALL SELECT -1, 'one entry', 'price', 1, 100, 90, TIMESTAMP '2019-02-01'
            UNION ALL SELECT -2 - i, 'constant error', 'price', i + 1, 100 + i, 90 + i, TIMESTAMP '2019-02-02'
            FROM range(300) t (i)""",
    )
