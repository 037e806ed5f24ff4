"""The four instrument families described as data.

One generic pipeline (:mod:`tidemark.plans.current`) runs over these
descriptions: which form fields are repaired and how, which columns build the
deployment key, how the pick-lists and the details table are projected, and
which date anchors the retrieval schedule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import composite_key, split_token
from tidemark.sources.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class Repair:
    """Where ``condition`` holds, ``target`` takes ``value`` (even NULL).

    Repairs run in the order listed, each seeing the previous ones' output.
    ``counted`` repairs are reported by the data-quality summary. Condition
    and value are built on use, as columns need an active session.
    """

    name: str
    target: str
    condition: Callable[[], Column]
    value: Callable[[], Column]
    counted: bool = True


def null_fallback(name: str, target: str, fallback: str) -> Repair:
    """A NULL field takes the typed-in fallback; empty strings are kept."""
    return Repair(name, target, lambda: F.col(target).isNull(), lambda: F.col(fallback))


@dataclass(frozen=True)
class Family:
    name: str
    deployment: str
    key_parts: tuple[str, ...]
    repairs: tuple[Repair, ...]
    # Pick-list of service groups (name = label = group, sites = visit site).
    service_group: str | None
    # Pick-list of deployments: (current-state column, published column).
    deployments_list: tuple[tuple[str, str], ...]
    deployments_distinct: bool
    # Details table: (current-state column, published column) in order.
    details: tuple[tuple[str, str], ...]
    anchor: str  # current-state column the schedule counts from
    latitude: str
    longitude: str
    deployment_date: str
    serial_slots: tuple[str, ...] = field(default=())

    @property
    def table(self) -> str:
        return self.name

    @property
    def record_fields(self) -> list[str]:
        """The family's own form fields, in export order."""
        names = INPUT_SCHEMAS[self.name].names
        return names[names.index("parentglobalid") + 1 :]

    @property
    def current_columns(self) -> list[str]:
        return [
            "unique_id",
            "objectid",
            "globalid",
            "parentglobalid",
            "CreationDate",
            "Creator",
            "EditDate",
            "Editor",
            "cmp_type",
            "site",
            *self.record_fields,
        ]

    @property
    def details_first_column(self) -> str:
        return self.details[0][1]

    @property
    def anchor_published(self) -> str:
        """Published details column holding the schedule anchor."""
        return dict(self.details)[self.anchor]

    def unique_id(self) -> Column:
        return composite_key(*self.key_parts)

    @property
    def mooring_parts(self) -> tuple[str, ...]:
        """The parts of the deployment key that stay the same from visit to visit."""
        return tuple(part for part in self.key_parts if part != "cmp_type")

    def mooring_key(self) -> Column:
        return composite_key(*self.mooring_parts)


UTR = Family(
    name="utr",
    deployment="utr_deployment",
    key_parts=("cmp_type", "site", "utr_deployment", "UTR_array_type"),
    repairs=(
        null_fallback("deployment_fallback", "utr_deployment", "gps_name"),
        null_fallback("group_fallback", "utr_service_group", "new_utr_service_group_long"),
    ),
    service_group="utr_service_group",
    deployments_list=(("utr_deployment", "name"), ("station", "label"), ("utr_service_group", "utr_service_group")),
    deployments_distinct=True,
    details=(
        ("utr_deployment", "utr_deployments"),
        ("station", "deployment_longname"),
        ("UTR_array_type", "UTR_array_type"),
        ("latitude", "latitude"),
        ("longitude", "longitude"),
        ("HOBO_Pos_1", "HOBO_Pos_1"),
        ("HOBO_Pos_2", "HOBO_Pos_2"),
        ("HOBO_Pos_3", "HOBO_Pos_3"),
        ("HOBO_Pos_4", "HOBO_Pos_4"),
        ("HOBO_Pos_5", "HOBO_Pos_5"),
        ("HOBO_Pos_6", "HOBO_Pos_6"),
        ("HOBO_Pos_7", "HOBO_Pos_7"),
        ("Accoustic_release_code", "Accoustic_release_code"),
        ("Acoustic_activation_date", "Acoustic_activation_date"),
        ("deployment_date", "deployment_date"),
    ),
    anchor="Acoustic_activation_date",
    latitude="latitude",
    longitude="longitude",
    deployment_date="deployment_date",
    serial_slots=tuple(f"HOBO_Pos_{i}" for i in range(1, 8)),
)

GTP = Family(
    name="gtp",
    deployment="gtp_deployment",
    key_parts=("cmp_type", "site", "gtp_deployment"),
    repairs=(
        null_fallback("deployment_fallback", "gtp_deployment", "gtp_gps_name"),
        null_fallback("group_fallback", "gtp_service_group", "new_gtp_service_group_name"),
    ),
    service_group="gtp_service_group",
    deployments_list=(("gtp_deployment", "name"), ("gtp_station", "label"), ("gtp_service_group", "gtp_service_group")),
    deployments_distinct=True,
    details=(
        ("gtp_deployment", "gtp_deployments"),
        ("gtp_latitude", "latitude"),
        ("gtp_longitude", "longitude"),
        ("HOBO_SN", "HOBO_SN"),
        ("gtp_deployment_date", "deployment_date"),
    ),
    anchor="gtp_deployment_date",
    latitude="gtp_latitude",
    longitude="gtp_longitude",
    deployment_date="gtp_deployment_date",
    serial_slots=("HOBO_SN",),
)

ADCP = Family(
    name="adcp",
    deployment="adcp_deployment",
    key_parts=("cmp_type", "site", "adcp_deployment"),
    repairs=(null_fallback("deployment_fallback", "adcp_deployment", "adcp_gps_name"),),
    service_group=None,
    deployments_list=(("adcp_deployment", "name"), ("adcp_station", "label"), ("site", "sites")),
    deployments_distinct=False,
    details=(
        ("adcp_deployment", "adcp_deployments"),
        ("adcp_station", "adcp_longname"),
        ("ADCP_type", "ADCP_type"),
        ("adcp_latitude", "latitude"),
        ("adcp_longitude", "longitude"),
        ("adcp_beacon_IMEI", "beacon_IMEI"),
        ("adcp_acoustic_release_code", "acoustic_release_code"),
        ("adcp_acoustic_activation_date", "acoustic_activation_date"),
        ("adcp_deployment_date", "deployment_date"),
    ),
    # The profiler has an activation date, but its schedule counts from deployment.
    anchor="adcp_deployment_date",
    latitude="adcp_latitude",
    longitude="adcp_longitude",
    deployment_date="adcp_deployment_date",
)

CT = Family(
    name="ct",
    deployment="ct_deployment",
    key_parts=("cmp_type", "site", "ct_deployment"),
    repairs=(
        Repair(
            "tributary_name",
            "ct_place",
            lambda: F.col("ct_place") == F.lit("tributary"),
            lambda: F.col("tributary_shortname"),
        ),
        # Reads the deployment name as submitted, before it is rebuilt below.
        Repair(
            "place_from_token",
            "ct_place",
            lambda: F.col("ct_place").isNull(),
            lambda: split_token("ct_deployment", 1),
        ),
        Repair(
            "group_flag",
            "ct_service_group",
            lambda: F.col("new_ct_service_group") == F.lit("yes"),
            lambda: F.col("new_ct_service_group_name"),
        ),
        Repair(
            "rebuild_deployment",
            "ct_deployment",
            lambda: F.lit(True),
            lambda: composite_key("ct_service_group", "ct_place"),
            counted=False,
        ),
    ),
    service_group="ct_service_group",
    deployments_list=(("ct_deployment", "name"), ("ct_place", "label"), ("ct_service_group", "ct_service_group")),
    deployments_distinct=True,
    details=(
        ("ct_deployment", "ct_deployments"),
        ("ct_latitude", "latitude"),
        ("ct_longitude", "longitude"),
        ("ct_serial", "ct_serial"),
        ("ct_battery", "battery"),
        ("ct_deployment_date", "deployment_date"),
    ),
    anchor="ct_deployment_date",
    latitude="ct_latitude",
    longitude="ct_longitude",
    deployment_date="ct_deployment_date",
    serial_slots=("ct_serial",),
)

FAMILIES: dict[str, Family] = {f.name: f for f in (UTR, GTP, ADCP, CT)}
