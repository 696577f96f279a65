"""Domain constants of the births model.

These are the fixed vocabularies the load and the reports agree on.
"""

from __future__ import annotations

# Mother age bands, youngest first; the first two are teenage bands.
AGE_BANDS = ["< 15", "15-19", "20-24", "25-29", "30-34", "35+"]
TEEN_BANDS = ["< 15", "15-19"]

# Education labels in level order: level 0 is 'Sin escolaridad', level 4 'Superior'.
EDUCATION_LEVELS = ["Sin escolaridad", "Primaria", "Secundaria", "Media superior", "Superior"]

# Education text that is imputed to the middle level.
EDUCATION_UNSPECIFIED = "no especificado"
EDUCATION_DEFAULT_LEVEL = 2

# Marital statuses in display order.
MARITAL_STATUSES = ["Soltera", "Casada", "Unión libre", "Otro"]

# Lower-cased spellings of a true teen flag; anything else is false.
TRUE_FLAG_SPELLINGS = ["true", "1", "yes"]

# Filler for absent labels, and for an absent place of delivery.
UNSPECIFIED = "No especificado"
DEFAULT_PLACE = "Hospital"

# Fallback geography for a state name that is not in the catalogue.
FALLBACK_REGION = "Centro"
FALLBACK_ZONE = "centro"

# Half-period labels: the load's year dimension and the dashboard's charts
# (the dashboard's use an en dash, U+2013).  Years up to the cut are the
# first half.
PERIOD_CUT_YEAR = 2014
LOAD_PERIODS = ("Primera mitad (2010-2014)", "Segunda mitad (2015-2018)")
DASHBOARD_PERIODS = ("2010–2014", "2015–2018")

# Geographic hierarchy root and level names.
COUNTRY_ROOT = "México"
LEVEL_NAMES = ("pais", "region", "estado")

# Dashboard filter value meaning "no region filter".
ALL_REGIONS = "Todas"

# Number of states a complete load is expected to cover.
EXPECTED_STATES = 32

# Text spellings read as missing in delivered CSV files.
CSV_NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]

# Accepted header spellings per feed column, after header normalisation;
# the first one present wins.
FEED_COLUMN_ALIASES = {
    "anio": ["anio", "ano", "año", "year"],
    "estado": ["estado", "nombre_estado"],
    "edad_madre": ["edad_madre"],
    "grupo_edad": ["grupo_edad"],
    "is_adolescente": ["is_adolescente"],
    "escolaridad": ["escolaridad", "nivel_escolaridad"],
    "nivel_escolar": ["nivel_escolar"],
    "estado_civil": ["estado_civil", "civil"],
    "tipo_parto": ["tipo_parto", "parto", "tipo_de_parto"],
    "institucion": ["institucion", "institucion_salud", "inst_salud"],
    "lugar_parto": ["lugar_parto", "lugar", "lugar_de_parto"],
    "total_nacimientos": ["total_nacimientos", "nacimientos", "total", "count"],
}
# Feed columns that may be absent from a delivered file.
OPTIONAL_FEED_COLUMNS = ["edad_madre", "nivel_escolar", "institucion", "lugar_parto"]
