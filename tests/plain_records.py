"""Joined survey records in plain Python, to check the Spark jobs against.

Every function works on lists of dicts and loops, so that it shares nothing
with the DataFrame code but the rules of the survey form.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq

FAMILIES = ("utr", "gtp", "adcp", "ct")
DEPLOYMENT = {"utr": "utr_deployment", "gtp": "gtp_deployment", "adcp": "adcp_deployment", "ct": "ct_deployment"}
FALLBACK = {"utr": "gps_name", "gtp": "gtp_gps_name", "adcp": "adcp_gps_name"}
ANCHOR = {
    "utr": "Acoustic_activation_date",
    "gtp": "gtp_deployment_date",
    "adcp": "adcp_deployment_date",
    "ct": "ct_deployment_date",
}
POSITION = {"utr": ("latitude", "longitude")} | {f: (f"{f}_latitude", f"{f}_longitude") for f in ("gtp", "adcp", "ct")}


def load(base: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def joined(base: str, family: str, visits: list[dict] | None = None, records: list[dict] | None = None) -> list[dict]:
    """Records under their visits, with ``visit``, ``site``, ``deployment``, ``parts`` and ``key``."""
    by_id: dict[str, list[dict]] = {}
    for visit in visits if visits is not None else load(base, "mooring"):
        by_id.setdefault(visit["globalid"], []).append(visit)
    out = []
    for record in records if records is not None else load(base, family):
        for visit in by_id.get(record["parentglobalid"], []) if record["parentglobalid"] is not None else []:
            site = visit["satellite_short"] if visit["site"] == "new" else visit["site"]
            name = record[DEPLOYMENT[family]]
            if family == "ct":
                place = record["ct_place"]
                if place == "tributary":
                    place = record["tributary_shortname"]
                if place is None and name is not None and "_" in name:
                    place = name.split("_")[1]
                group = record["ct_service_group"]
                if record["new_ct_service_group"] == "yes":
                    group = record["new_ct_service_group_name"]
                name = None if group is None or place is None else f"{group}_{place}"
            elif name is None:
                name = record[FALLBACK[family]]
            parts = (site, name) + ((record["UTR_array_type"],) if family == "utr" else ())
            whole = (visit["cmp_type"], *parts)
            kind = visit["cmp_type"]
            out.append(
                {
                    "record": record,
                    "visit": visit,
                    "site": site,
                    "deployment": name,
                    "kind": None if kind is None else kind.strip(" ").lower(),
                    "parts": None if None in parts else parts,
                    "mooring": None if None in parts else "_".join(parts),
                    "key": None if None in whole else "_".join(whole),
                }
            )
    return out


def newest(rows: list[dict]) -> dict:
    """The row that current state keeps: no edit time first, then the latest, then the larger id."""
    open_rows = [r for r in rows if r["record"]["EditDate"] is None]
    if open_rows:
        return max(open_rows, key=lambda r: r["record"]["objectid"])
    return max(rows, key=lambda r: (r["record"]["EditDate"], r["record"]["objectid"]))


def grouped(rows: list, key) -> dict:
    out: dict = {}
    for row in rows:
        out.setdefault(key(row), []).append(row)
    return out
