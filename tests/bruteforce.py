"""Plain-Python rebuild of Bronze and Silver, used as an independent check.

It reads the same Parquet inputs with pyarrow and walks every file line by
line with the standard csv module, so it shares no code with the Spark
pipeline.
"""

from __future__ import annotations

import calendar
import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq

from quakelake import domain

NUMBER = re.compile(r"^[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?$|^[+-]?[iI][nN][fF]([iI][nN][iI][tT][yY])?$")
DATE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")
TIME = re.compile(r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
STATE = re.compile(r",\s*([A-ZÑ]{2,4})\s*$")
MISSING = {"", *domain.NULL_TOKENS}


def number(text):
    if text is None or not NUMBER.match(text):
        return None
    return float(text)


def date(text):
    m = DATE.match(text) if text is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def hour(text):
    m = TIME.match(text) if text is not None else None
    if not m:
        return -1
    h, mi, s = int(m[1]), int(m[2]), int(m[3])
    return h if h <= 23 and mi <= 59 and s <= 59 else -1


def state(reference):
    if not isinstance(reference, str):
        return domain.UNKNOWN_STATE
    m = STATE.search(reference.strip())
    return domain.STATE_BY_CODE.get(m.group(1), domain.UNKNOWN_STATE) if m else domain.UNKNOWN_STATE


def magnitude_class(m):
    if m is None:
        return domain.NO_MAGNITUDE_CLASS
    for _, lo, hi, name, _ in domain.MAGNITUDE_CLASSES:
        if lo <= m < hi:
            return name
    return domain.NO_MAGNITUDE_CLASS


def bronze(source_dir):
    lines = pq.read_table(os.path.join(source_dir, "catalog_lines.parquet")).to_pylist()
    files = pq.read_table(os.path.join(source_dir, "catalog_files.parquet")).to_pylist()
    landed = {f["file_name"]: f["landed_at"] for f in files}
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    out = []
    for name in sorted(by_file, key=lambda n: (landed.get(n) is None, landed.get(n) or dt.datetime.min, n)):
        numbered = by_file[name]
        text = {no: raw.decode("latin-1").removesuffix("\r") for no, raw in numbered.items()}
        if 5 not in text:
            continue
        header = [h.strip().replace(" ", "_") for h in text[5].split(",")]
        for no in sorted(text):
            if no <= 5 or text[no] == "":
                continue
            fields = next(csv.reader([text[no]]))
            rec = {}
            for field in domain.RECORD_FIELDS:
                i = header.index(field) if field in header else -1
                v = fields[i] if 0 <= i < len(fields) else None
                rec[field] = None if v is None or v in MISSING else v
            rec["_src_file"], rec["_src_line"] = name, no
            out.append(rec)
    return out


def silver(source_dir):
    """(silver rows, rejected (file, line) pairs, duplicates count, undated count)."""
    rows = bronze(source_dir)
    rejected, seen, kept = [], set(), []
    duplicates = 0
    for r in rows:
        lat, lon, depth = number(r["Latitud"]), number(r["Longitud"]), number(r["Profundidad"])
        ok = (
            lat is not None and lon is not None and depth is not None
            and domain.LAT_MIN <= lat <= domain.LAT_MAX
            and domain.LON_MIN <= lon <= domain.LON_MAX
            and domain.DEPTH_MIN <= depth <= domain.DEPTH_MAX
        )
        if not ok:
            rejected.append((r["_src_file"], r["_src_line"]))
            continue
        key = (date(r["Fecha"]), r["Hora"], lat, lon)
        if key in seen:
            duplicates += 1
            continue
        seen.add(key)
        kept.append((r, lat, lon, depth))
    out, undated = [], 0
    for r, lat, lon, depth in kept:
        d = date(r["Fecha"])
        if d is None:
            undated += 1
            continue
        mag = number(r["Magnitud"])
        st = state(r["Referencia_de_localizacion"])
        region = domain.REGION_BY_STATE.get(st, domain.UNKNOWN_REGION)
        out.append(
            {
                "fecha_local": d,
                "hora_local": r["Hora"],
                "fecha_utc": date(r["Fecha_UTC"]),
                "hora_utc": r["Hora_UTC"],
                "magnitud": mag,
                "magnitud_disponible": mag is not None,
                "clasificacion_magnitud": magnitude_class(mag),
                "latitud": lat,
                "longitud": lon,
                "profundidad_km": depth,
                "referencia": r["Referencia_de_localizacion"],
                "estado": st,
                "region_sismica": region,
                "zona_geografica": domain.ZONE_BY_REGION.get(region, domain.UNKNOWN_ZONE),
                "estatus": r["Estatus"],
                "anio": d.year,
                "mes": d.month,
                "dia": d.day,
                "hora_del_dia": hour(r["Hora"]),
                "dia_semana": calendar.day_name[d.weekday()],
                "estacion": domain.SEASON_BY_MONTH[d.month],
                "decada": d.year // 10 * 10,
            }
        )
    return out, rejected, duplicates, undated
