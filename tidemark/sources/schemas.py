"""Declared schemas of the survey exports and of the published tables.

Every table is read with one of these schemas; nothing is inferred. Column
names are kept exactly as the survey form and the published files spell them,
including the misspelt ``Accoustic_release_code`` and the truncated
``Retrieval_Clas``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
D = DoubleType()
TS = TimestampNTZType()
L = LongType()
I = IntegerType()

# Audit columns carried by every survey table, in export order.
AUDIT_COLUMNS = ["objectid", "globalid", "CreationDate", "Creator", "EditDate", "Editor"]
AUDIT_FIELDS = [
    StructField("objectid", L),
    StructField("globalid", S),
    StructField("CreationDate", TS),
    StructField("Creator", S),
    StructField("EditDate", TS),
    StructField("Editor", S),
]
PARENT_KEY = "parentglobalid"


def _struct(*pairs: tuple[str, DataType]) -> list[StructField]:
    return [StructField(name, dtype) for name, dtype in pairs]


MOORING = StructType(
    AUDIT_FIELDS
    + _struct(
        ("cmp_type", S),
        ("site", S),
        ("satellite_short", S),
        ("satellite_long", S),
        ("comments", S),
    )
)

UTR = StructType(
    AUDIT_FIELDS
    + _struct(
        (PARENT_KEY, S),
        ("utr_deployment", S),
        ("gps_name", S),
        ("utr_service_group", S),
        ("new_utr_service_group_long", S),
        ("station", S),
        ("UTR_array_type", S),
        ("latitude", D),
        ("longitude", D),
        ("HOBO_Pos_1", S),
        ("HOBO_Pos_2", S),
        ("HOBO_Pos_3", S),
        ("HOBO_Pos_4", S),
        ("HOBO_Pos_5", S),
        ("HOBO_Pos_6", S),
        ("HOBO_Pos_7", S),
        ("Accoustic_release_code", S),
        ("Acoustic_activation_date", TS),
        ("deployment_date", TS),
    )
)

GTP = StructType(
    AUDIT_FIELDS
    + _struct(
        (PARENT_KEY, S),
        ("gtp_deployment", S),
        ("gtp_gps_name", S),
        ("gtp_service_group", S),
        ("new_gtp_service_group_name", S),
        ("gtp_station", S),
        ("gtp_latitude", D),
        ("gtp_longitude", D),
        ("HOBO_SN", S),
        ("gtp_deployment_date", TS),
    )
)

ADCP = StructType(
    AUDIT_FIELDS
    + _struct(
        (PARENT_KEY, S),
        ("adcp_deployment", S),
        ("adcp_gps_name", S),
        ("adcp_station", S),
        ("ADCP_type", S),
        ("adcp_latitude", D),
        ("adcp_longitude", D),
        ("adcp_beacon_IMEI", S),
        ("adcp_acoustic_release_code", S),
        ("adcp_acoustic_activation_date", TS),
        ("adcp_deployment_date", TS),
    )
)

CT = StructType(
    AUDIT_FIELDS
    + _struct(
        (PARENT_KEY, S),
        ("ct_deployment", S),
        ("ct_place", S),
        ("tributary_shortname", S),
        ("ct_service_group", S),
        ("new_ct_service_group", S),
        ("new_ct_service_group_name", S),
        ("ct_latitude", D),
        ("ct_longitude", D),
        ("ct_serial", S),
        ("ct_battery", D),
        ("ct_deployment_date", TS),
    )
)

SITE_LIST = StructType(_struct(("name", S), ("label", S)))
ADCP_DEPLOYMENT_LIST = StructType(_struct(("name", S), ("label", S), ("sites", S)))

# Input tables by export name.
INPUT_SCHEMAS: dict[str, StructType] = {
    "mooring": MOORING,
    "utr": UTR,
    "gtp": GTP,
    "adcp": ADCP,
    "ct": CT,
    "site_list": SITE_LIST,
    "adcp_deployment_list": ADCP_DEPLOYMENT_LIST,
}

# Published pick-lists: a name, a label and (below the top level) a parent column.
PICK_LIST_SITES = SITE_LIST
PICK_LIST_WITH_SITES = ADCP_DEPLOYMENT_LIST


def pick_list_schema(parent: str | None) -> StructType:
    fields = _struct(("name", S), ("label", S))
    if parent is not None:
        fields.append(StructField(parent, S))
    return StructType(fields)


SCHEDULE_FIELDS = _struct(("retrieval_date", TS), ("days_retrieval", D), ("Retrieval_Clas", I))

UTR_DETAILS = StructType(
    _struct(
        ("utr_deployments", S),
        ("deployment_longname", S),
        ("UTR_array_type", S),
        ("latitude", D),
        ("longitude", D),
        ("HOBO_Pos_1", S),
        ("HOBO_Pos_2", S),
        ("HOBO_Pos_3", S),
        ("HOBO_Pos_4", S),
        ("HOBO_Pos_5", S),
        ("HOBO_Pos_6", S),
        ("HOBO_Pos_7", S),
        ("Accoustic_release_code", S),
        ("Acoustic_activation_date", TS),
        ("deployment_date", TS),
    )
    + SCHEDULE_FIELDS
)

GTP_DETAILS = StructType(
    _struct(
        ("gtp_deployments", S),
        ("latitude", D),
        ("longitude", D),
        ("HOBO_SN", S),
        ("deployment_date", TS),
    )
    + SCHEDULE_FIELDS
)

ADCP_DETAILS = StructType(
    _struct(
        ("adcp_deployments", S),
        ("adcp_longname", S),
        ("ADCP_type", S),
        ("latitude", D),
        ("longitude", D),
        ("beacon_IMEI", S),
        ("acoustic_release_code", S),
        ("acoustic_activation_date", TS),
        ("deployment_date", TS),
    )
    + SCHEDULE_FIELDS
)

CT_DETAILS = StructType(
    _struct(
        ("ct_deployments", S),
        ("latitude", D),
        ("longitude", D),
        ("ct_serial", S),
        ("battery", D),
        ("deployment_date", TS),
    )
    + SCHEDULE_FIELDS
)

DETAILS_SCHEMAS: dict[str, StructType] = {
    "utr": UTR_DETAILS,
    "gtp": GTP_DETAILS,
    "adcp": ADCP_DETAILS,
    "ct": CT_DETAILS,
}
