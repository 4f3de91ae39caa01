"""Reference SQL of the catalog jobs, for DuckDB over the raw input tables.

``sql/catalog_layers.sql`` rebuilds every layer (Bronze through Gold and the
dashboard defaults) as common table expressions; each ``sql/<job>.sql``
is the final query of one job over those layers.  Lookup tables in the SQL
are generated from :mod:`quakelake.domain`, so both engines share one
definition of states, regions, zones, classes and seasons.
"""

from __future__ import annotations

from pathlib import Path

from quakelake import domain

SQL_DIR = Path(__file__).parent / "sql"
LAYERS_FILE = "catalog_layers.sql"

# Whitespace as Python's str.strip and Java's Unicode \s see it, within Latin-1.
WHITESPACE = r"[\s\x{0B}\x{85}\x{A0}]"
NUMBER = r"[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?|[+-]?(?i:inf(inity)?)"
NUMBER_FIELDS = {"Magnitud": "magnitud", "Latitud": "latitud", "Longitud": "longitud", "Profundidad": "profundidad_km"}


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _case(expr: str, mapping: dict, default: str) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"CASE {expr} {whens} ELSE {_q(default)} END"


def _placeholders() -> dict[str, str]:
    fields = domain.RECORD_FIELDS
    tokens = ", ".join(_q(t) for t in ["", *domain.NULL_TOKENS])
    state = _case(
        f"regexp_extract(referencia, ',{WHITESPACE}*([A-ZÑ]{{2,4}}){WHITESPACE}*$', 1)",
        domain.STATE_BY_CODE,
        domain.UNKNOWN_STATE,
    )
    region = _case("estado", domain.REGION_BY_STATE, domain.UNKNOWN_REGION)
    zone = _case(f"({region})", domain.ZONE_BY_REGION, domain.UNKNOWN_ZONE)
    classes = " ".join(
        f"WHEN magnitud >= {lo} AND magnitud < {hi} THEN {_q(name)}" for _, lo, hi, name, _ in domain.MAGNITUDE_CLASSES
    )
    seasons = {}
    for month, season in domain.SEASON_BY_MONTH.items():
        seasons.setdefault(season, []).append(str(month))
    season_case = " ".join(f"WHEN month(fecha_local) IN ({', '.join(ms)}) THEN {_q(s)}" for s, ms in seasons.items())
    return {
        "{bind_fields}": ", ".join(f"vals[list_position(header, {_q(f)})] AS {f}" for f in fields),
        "{field_names}": ", ".join(_q(f) for f in fields),
        "{null_fields}": ", ".join(f"CASE WHEN {f} IN ({tokens}) THEN NULL ELSE {f} END AS {f}" for f in fields),
        "{number_fields}": ",\n           ".join(
            f"CASE WHEN regexp_full_match(b.{raw}, '{NUMBER}') THEN TRY_CAST(b.{raw} AS DOUBLE) END AS {col}"
            for raw, col in NUMBER_FIELDS.items()
        ),
        "{lat_min}": str(domain.LAT_MIN),
        "{lat_max}": str(domain.LAT_MAX),
        "{lon_min}": str(domain.LON_MIN),
        "{lon_max}": str(domain.LON_MAX),
        "{depth_min}": str(domain.DEPTH_MIN),
        "{depth_max}": str(domain.DEPTH_MAX),
        "{state_case}": state,
        "{region_case}": region,
        "{zone_case}": zone,
        "{class_case}": f"CASE {classes} ELSE {_q(domain.NO_MAGNITUDE_CLASS)} END",
        "{season_case}": f"CASE {season_case} ELSE {_q(domain.UNKNOWN_SEASON)} END",
        "{radius}": str(domain.EARTH_RADIUS_KM),
        "{lat0}": str(domain.ORIGIN_LAT),
        "{lon0}": str(domain.ORIGIN_LON),
        "{ws}": WHITESPACE,
    }


def _fill(text: str) -> str:
    for key, value in _placeholders().items():
        text = text.replace(key, value)
    return text


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != LAYERS_FILE)


def reference_sql(name: str) -> str:
    """One DuckDB statement answering job ``name`` from catalog_lines, catalog_files and dashboard_filters."""
    layers = _fill(_strip_comments((SQL_DIR / LAYERS_FILE).read_text())).strip()
    final = _fill(_strip_comments((SQL_DIR / f"{name}.sql").read_text())).strip()
    if final.upper().startswith("WITH "):
        return f"WITH {layers},\n{final[5:]}"
    return f"WITH {layers}\n{final}"
