"""Form-field repairs and current-state rules on hand-built survey rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Row

from tidemark.plans import current as cur
from tidemark.sources.schemas import CT, MOORING, UTR

T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 6, 1)


def _visits(spark, rows):
    full = [{**{f: None for f in MOORING.names}, **r} for r in rows]
    return cur.resolve_sites(spark.createDataFrame([Row(**r) for r in full], MOORING))


def _records(spark, schema, rows):
    full = [{**{f: None for f in schema.names}, **{"CreationDate": T0}, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in schema.names) for r in full], schema)


def test_ct_repairs_in_order(spark):
    visits = _visits(spark, [dict(objectid=1, globalid="V1", cmp_type="servicing", site="S1", CreationDate=T0)])
    rows = [
        # unnamed tributary falls through to the token of the submitted name
        dict(objectid=1, globalid="c1", parentglobalid="V1", ct_place="tributary", ct_deployment="river_mid", ct_service_group="river", EditDate=T0),
        # no second token
        dict(objectid=2, globalid="c2", parentglobalid="V1", ct_place=None, ct_deployment="solo", ct_service_group="G2", EditDate=T0),
        # flag without a new name nulls the group
        dict(objectid=3, globalid="c3", parentglobalid="V1", ct_place="upper", ct_deployment="G1_upper", ct_service_group="G1", new_ct_service_group="yes", EditDate=T0),
        # named tributary
        dict(objectid=4, globalid="c4", parentglobalid="V1", ct_place="tributary", tributary_shortname="T3", ct_service_group="G4", EditDate=T0),
    ]
    joined = {r.objectid: r for r in cur.joined_records(cur.family("ct"), _records(spark, CT, rows), visits).collect()}
    assert (joined[1].ct_place, joined[1].ct_deployment) == ("mid", "river_mid")
    assert (joined[2].ct_place, joined[2].ct_deployment, joined[2].unique_id) == (None, None, None)
    assert (joined[3].ct_service_group, joined[3].ct_deployment) == (None, None)
    assert (joined[4].ct_place, joined[4].ct_deployment, joined[4].unique_id) == ("T3", "G4_T3", "servicing_S1_G4_T3")


def test_utr_current_rules(spark):
    visits = _visits(
        spark,
        [
            dict(objectid=1, globalid="V1", cmp_type="servicing", site="S1", CreationDate=T0, EditDate=T1),
            dict(objectid=2, globalid="V2", cmp_type="servicing", site="new", satellite_short=None, CreationDate=T0),
            dict(objectid=3, globalid="V3", cmp_type="servicing", site="new", satellite_short="SAT", CreationDate=T0),
        ],
    )
    rows = [
        # same key: the newer record wins whole, its NULL latitude included
        dict(objectid=10, globalid="a", parentglobalid="V1", utr_deployment="D", UTR_array_type="30m", latitude=-33.0, EditDate=T0),
        dict(objectid=11, globalid="b", parentglobalid="V1", utr_deployment=None, gps_name="D", UTR_array_type="30m", EditDate=T1),
        # empty string is not NULL: no fallback
        dict(objectid=12, globalid="c", parentglobalid="V1", utr_deployment="", gps_name="N1", UTR_array_type="30m", EditDate=T0),
        # placeholder site without a code: NULL site and key
        dict(objectid=13, globalid="d", parentglobalid="V2", utr_deployment="D", UTR_array_type="30m", EditDate=T0),
        dict(objectid=14, globalid="e", parentglobalid="V2", utr_deployment="E", UTR_array_type="30m", EditDate=None),
        # typed-in site code resolves
        dict(objectid=15, globalid="f", parentglobalid="V3", utr_deployment="D", UTR_array_type="30m", EditDate=T0),
        # orphans vanish
        dict(objectid=16, globalid="g", parentglobalid="V9", utr_deployment="D", UTR_array_type="30m", EditDate=T1),
        dict(objectid=17, globalid="h", parentglobalid=None, utr_deployment="D", UTR_array_type="30m", EditDate=T1),
        # key collision: ('D_x', '30m') and ('D', 'x_30m') give one key
        dict(objectid=18, globalid="i", parentglobalid="V1", utr_deployment="D_x", UTR_array_type="30m", EditDate=T0),
        dict(objectid=19, globalid="j", parentglobalid="V1", utr_deployment="D", UTR_array_type="x_30m", EditDate=T1),
    ]
    current = {r.unique_id: r for r in cur.current_state(cur.family("utr"), _records(spark, UTR, rows), visits).collect()}
    assert current["servicing_S1_D_30m"].objectid == 11
    assert current["servicing_S1_D_30m"].latitude is None
    assert current["servicing_S1__30m"].utr_deployment == ""
    assert current[None].objectid == 14
    assert current["servicing_SAT_D_30m"].site == "SAT"
    assert current["servicing_S1_D_x_30m"].objectid == 19
    assert {r.objectid for r in current.values()} == {11, 12, 14, 15, 19}
    keyed = cur.current_state(cur.family("utr"), _records(spark, UTR, rows), visits, null_keys="drop")
    assert None not in {r.unique_id for r in keyed.collect()}
