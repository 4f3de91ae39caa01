"""Domain constants of the Mexican earthquake catalog.

These values define what the data means (valid box, state codes, seismic
regions, magnitude classes, seasons) and must stay exactly as written for
results to agree with the catalog's published conventions.
"""

from __future__ import annotations

# Record fields of a delivered catalog file, as named after header
# normalisation (names trimmed, inner spaces turned into underscores).
RECORD_FIELDS = [
    "Fecha",
    "Hora",
    "Magnitud",
    "Latitud",
    "Longitud",
    "Profundidad",
    "Referencia_de_localizacion",
    "Fecha_UTC",
    "Hora_UTC",
    "Estatus",
]

# Lines before the header line in every delivered file.
PREAMBLE_LINES = 4
HEADER_LINE_NO = PREAMBLE_LINES + 1

# Text encoding of delivered files.
FILE_ENCODING = "ISO-8859-1"

# Field values read as missing, besides the empty field (the usual
# missing-value spellings of CSV readers).
NULL_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN",
    "-1.#IND", "-1.#QNAN",
]

# Valid box for an event, all bounds inclusive: degrees north, degrees
# east, depth in km.
LAT_MIN, LAT_MAX = 14.0, 33.0
LON_MIN, LON_MAX = -119.0, -86.0
DEPTH_MIN, DEPTH_MAX = 0.0, 700.0

# Distance origin (Mexico City) and Earth radius for great-circle distances.
ORIGIN_LAT, ORIGIN_LON = 19.4326, -99.1332
EARTH_RADIUS_KM = 6371.0

# State code at the end of a location reference -> state name.
STATE_BY_CODE = {
    "AGS": "AGUASCALIENTES", "BC": "BAJA CALIFORNIA", "BCS": "BAJA CALIFORNIA SUR",
    "CAMP": "CAMPECHE", "CHIS": "CHIAPAS", "CHIH": "CHIHUAHUA", "COAH": "COAHUILA",
    "COL": "COLIMA", "CDMX": "CIUDAD DE MEXICO", "DF": "CIUDAD DE MEXICO",
    "DGO": "DURANGO", "GTO": "GUANAJUATO", "GRO": "GUERRERO", "HGO": "HIDALGO",
    "JAL": "JALISCO", "MEX": "ESTADO DE MEXICO", "MICH": "MICHOACAN",
    "MOR": "MORELOS", "NAY": "NAYARIT", "NL": "NUEVO LEON", "OAX": "OAXACA",
    "PUE": "PUEBLA", "QRO": "QUERETARO", "QROO": "QUINTANA ROO", "SLP": "SAN LUIS POTOSI",
    "SIN": "SINALOA", "SON": "SONORA", "TAB": "TABASCO", "TAMS": "TAMAULIPAS",
    "TLAX": "TLAXCALA", "VER": "VERACRUZ", "YUC": "YUCATAN", "ZAC": "ZACATECAS",
}

# State name -> seismic region.
REGION_BY_STATE = {
    "BAJA CALIFORNIA": "Norte", "BAJA CALIFORNIA SUR": "Norte", "SONORA": "Norte",
    "CHIHUAHUA": "Norte", "COAHUILA": "Norte", "NUEVO LEON": "Norte", "TAMAULIPAS": "Norte",
    "SINALOA": "Pacifico", "NAYARIT": "Pacifico", "JALISCO": "Pacifico",
    "COLIMA": "Pacifico", "MICHOACAN": "Pacifico",
    "GUERRERO": "Costa", "OAXACA": "Costa", "CHIAPAS": "Costa",
    "CIUDAD DE MEXICO": "Centro", "ESTADO DE MEXICO": "Centro", "MORELOS": "Centro",
    "PUEBLA": "Centro", "TLAXCALA": "Centro", "HIDALGO": "Centro",
    "QUERETARO": "Centro", "GUANAJUATO": "Centro", "AGUASCALIENTES": "Centro",
    "ZACATECAS": "Centro", "SAN LUIS POTOSI": "Centro", "DURANGO": "Centro",
    "VERACRUZ": "Golfo", "TABASCO": "Golfo", "CAMPECHE": "Sureste",
    "YUCATAN": "Sureste", "QUINTANA ROO": "Sureste",
}

# Seismic region -> geographic zone.
ZONE_BY_REGION = {
    "Norte": "Frontera Norte", "Pacifico": "Pacifico", "Costa": "Pacifico Sur",
    "Centro": "Altiplano Central", "Golfo": "Golfo de Mexico", "Sureste": "Peninsula de Yucatan",
}

# Fallback labels when a reference yields no known state.
UNKNOWN_STATE = "DESCONOCIDO"
UNKNOWN_REGION = "Desconocida"
UNKNOWN_ZONE = "Desconocida"

# Magnitude classes: id, lower bound (included), upper bound (excluded),
# class name, description.
MAGNITUDE_CLASSES = [
    (1, 0.0, 2.0, "Micro", "Generalmente no se siente"),
    (2, 2.0, 4.0, "Menor", "Se siente ligeramente"),
    (3, 4.0, 5.0, "Ligero", "Sacudida notable"),
    (4, 5.0, 6.0, "Moderado", "Puede causar danos menores"),
    (5, 6.0, 7.0, "Fuerte", "Danos en zonas pobladas"),
    (6, 7.0, 8.0, "Mayor", "Danos graves en areas extensas"),
    (7, 8.0, 10.0, "Gran sismo", "Devastacion en cientos de km"),
]
# Class of a missing magnitude or one outside every band.
NO_MAGNITUDE_CLASS = "Sin magnitud"

# Seasons by month of the local date.
SEASON_BY_MONTH = {
    3: "Primavera", 4: "Primavera", 5: "Primavera",
    6: "Verano", 7: "Verano", 8: "Verano",
    9: "Otono", 10: "Otono", 11: "Otono",
    12: "Invierno", 1: "Invierno", 2: "Invierno",
}
UNKNOWN_SEASON = "Desconocida"

# Significant events and tsunami-risk rule.
SIGNIFICANT_MIN_MAGNITUDE = 5.0
STRONG_MIN_MAGNITUDE = 7.0
TSUNAMI_MIN_MAGNITUDE = 7.0
TSUNAMI_REGIONS = ["Costa", "Pacifico"]

# Well-known earthquake dates used as a validation lookup.
KNOWN_DATES = ["1985-09-19", "2017-09-07", "2017-09-19"]

# First year of the "recent years" business question.
RECENT_SINCE_YEAR = 2016

# Dashboard filter defaults and selectable magnitude bounds.
DEFAULT_FIRST_YEAR = 2000
DEFAULT_MAG_MIN = 5.0
DEFAULT_MAG_MAX = 8.5
MAG_FLOOR = 3.0
MAG_CEILING = 8.5

# Edges of the seven half-unit magnitude bins of the dashboard.
MAGNITUDE_BIN_EDGES = [5.0, 5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 8.5]

# Month labels of the hour-by-month matrix, January first.
MONTH_LABELS = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]

# Map marker colours by magnitude tier (>= 7, >= 6, other) and marker cap.
MARKER_COLOR_MAJOR = "#d9534f"
MARKER_COLOR_STRONG = "#ff6b35"
MARKER_COLOR_OTHER = "#f7c548"
MARKER_CAP = 3000

# Grid cell of the map aggregation, degrees.
MAP_CELL_DEG = 0.5
