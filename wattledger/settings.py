"""Business constants shared across jobs."""

from types import MappingProxyType

SOURCE_SYSTEM = "catalog_site"
SITE_URL = "https://catalog.example"

# Vehicle kinds covered by the catalog, mapped to their display labels.
KIND_LABELS = MappingProxyType(
    {"car": "Electric car (4W)", "bike": "Electric bike / scooter (2W)"}
)
KINDS = tuple(KIND_LABELS)

# Range test cycles, most reliable first, mapped to their WLTP conversion factors.
# The factors are approximations, not certified figures.
CYCLE_FACTORS = MappingProxyType(
    {"WLTP": "1", "CLTC": "0.82", "NEDC": "0.78", "MIDC": "0.88", "ARA": "0.90"}
)
CYCLES = tuple(CYCLE_FACTORS)

# Default variant name for models that list no variants.
UNNAMED_VARIANT = "Model"

RUPEES_PER_LAKH = 100_000

# Storage types for measure columns.
RUPEES_TYPE = "decimal(14,2)"
ENERGY_KWH_TYPE = "decimal(10,3)"
POWER_KW_TYPE = "decimal(10,3)"
DISTANCE_KM_TYPE = "decimal(10,2)"
PERCENT_TYPE = "decimal(10,4)"
UNIT_PRICE_TYPE = "decimal(14,4)"
